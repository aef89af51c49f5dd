-- Each category's revenue in the months in which it has sales.
-- uses: sales
SELECT product_category, year_month, sum(amount)::DOUBLE AS total_revenue
FROM sales
WHERE product_category IS NOT NULL
GROUP BY ALL

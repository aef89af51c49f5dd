-- Each product's revenue y in the months in which it has sales, at positions x from 1.
-- uses: sales
SELECT product_name,
       product_category,
       year_month,
       row_number() OVER (PARTITION BY product_name, product_category ORDER BY year_month) AS x,
       sum(amount)::DOUBLE AS y
FROM sales
WHERE product_name IS NOT NULL AND product_category IS NOT NULL
GROUP BY product_name, product_category, year_month

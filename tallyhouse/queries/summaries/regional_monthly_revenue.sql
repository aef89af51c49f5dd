-- uses: sales
SELECT region, year_month, sum(amount)::DOUBLE AS total_revenue
FROM sales
WHERE region IS NOT NULL
GROUP BY ALL

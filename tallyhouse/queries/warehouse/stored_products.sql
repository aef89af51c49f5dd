-- uses: product_performance
SELECT * REPLACE (coalesce(avg_unit_price, 0) AS avg_unit_price)
FROM product_performance

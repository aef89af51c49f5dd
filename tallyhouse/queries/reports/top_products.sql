-- uses: product_performance
SELECT row_number() OVER (ORDER BY total_revenue DESC, product_name, product_category) AS position,
       * REPLACE (coalesce(avg_unit_price, 0) AS avg_unit_price)
FROM product_performance
QUALIFY position <= 15

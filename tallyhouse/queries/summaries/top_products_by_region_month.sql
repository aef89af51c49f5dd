-- uses: sales, regional_monthly_revenue
SELECT region,
       year_month,
       row_number() OVER (
           PARTITION BY region, year_month ORDER BY sum(amount) DESC, product_name, product_category
       ) AS position,
       product_name,
       product_category,
       sum(amount)::DOUBLE AS total_revenue,
       sum(amount)::DOUBLE / nullif(any_value(market.total_revenue), 0) AS share
FROM sales JOIN regional_monthly_revenue AS market USING (region, year_month)
WHERE product_name IS NOT NULL AND product_category IS NOT NULL
GROUP BY region, year_month, product_name, product_category
QUALIFY position <= 3

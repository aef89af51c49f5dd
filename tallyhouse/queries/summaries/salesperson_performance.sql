-- uses: sales
SELECT salesperson,
       sum(amount)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS order_count,
       sum(amount)::DOUBLE / nullif(count(revenue), 0) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers,
       row_number() OVER (ORDER BY sum(amount) DESC, salesperson) AS rank
FROM sales
WHERE salesperson IS NOT NULL
GROUP BY salesperson

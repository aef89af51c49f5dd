-- uses: sales
SELECT customer_id,
       sum(amount)::DOUBLE AS customer_lifetime_value,
       count(DISTINCT order_id) AS order_count,
       min(date)::VARCHAR AS first_purchase,
       max(date)::VARCHAR AS last_purchase,
       sum(amount)::DOUBLE / nullif(count(revenue), 0) AS avg_order_value,
       max(date) - min(date) AS customer_tenure_days
FROM sales
WHERE customer_id IS NOT NULL
GROUP BY ALL

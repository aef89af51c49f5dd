-- uses: billed_records
SELECT salesperson,
       coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS unique_customers,
       row_number() OVER (ORDER BY total_revenue DESC, salesperson) AS rank
FROM billed_records
WHERE salesperson IS NOT NULL
GROUP BY salesperson

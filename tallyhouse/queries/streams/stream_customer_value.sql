-- uses: billed_records
SELECT customer_id,
       coalesce(sum(amount), 0)::DOUBLE AS customer_lifetime_value,
       count(DISTINCT order_id) AS order_count,
       min(date) AS first_purchase,
       max(date) AS last_purchase,
       avg(amount) AS avg_order_value,
       max(date)::DATE - min(date)::DATE AS customer_tenure_days
FROM billed_records
WHERE customer_id IS NOT NULL
GROUP BY ALL

-- uses: billed_records
SELECT date[:7] AS year_month,
       count(*) AS record_count,
       coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM billed_records
GROUP BY ALL

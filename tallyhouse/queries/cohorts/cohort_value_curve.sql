-- uses: sales, first_purchase_month, cohort_sizes
WITH months AS (
    SELECT *,
           (cohort_month || '-01')::DATE AS began,
           unnest(generate_series(began, (SELECT max(date) FROM sales), INTERVAL 1 MONTH)) AS month
    FROM cohort_sizes
),
spend AS (
    SELECT cohort_month, date_trunc('month', date) AS month, sum(amount) AS amount
    FROM sales JOIN first_purchase_month USING (customer_id)
    GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', began, month) AS months_since_first,
       cohort_size,
       coalesce(amount, 0)::DOUBLE AS revenue,
       (sum(amount) OVER (PARTITION BY cohort_month ORDER BY month))::DOUBLE AS cumulative_revenue,
       cumulative_revenue / cohort_size AS value_per_customer
FROM months LEFT JOIN spend USING (cohort_month, month)

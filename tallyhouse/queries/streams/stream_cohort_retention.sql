-- uses: billed_records
WITH visits AS (
    SELECT customer_id,
           min(date[:7]) OVER (PARTITION BY customer_id) AS cohort_month,
           date[:7] AS activity_month
    FROM billed_records
    WHERE customer_id IS NOT NULL
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month,
       activity_month,
       count(DISTINCT customer_id) AS active_customers,
       cohort_size,
       round_even(active_customers / cohort_size * 10000, 0) / 10000 AS retention_rate
FROM visits JOIN sizes USING (cohort_month)
GROUP BY cohort_month, activity_month, cohort_size

-- uses: retention_counts
SELECT *,
       row_number() OVER (PARTITION BY cohort_month ORDER BY activity_month)
           - row_number() OVER (PARTITION BY activity_month ORDER BY cohort_month) AS cohort_age,
       date_diff('month', (cohort_month || '-01')::DATE, (activity_month || '-01')::DATE)
           AS months_since_first
FROM retention_counts

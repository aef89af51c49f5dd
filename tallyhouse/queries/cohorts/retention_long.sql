-- uses: retention_counts
SELECT cohort_month,
       activity_month,
       round_even(active_customers / cohort_size * 10000, 0) / 10000 AS retention_rate,
       cohort_size
FROM retention_counts

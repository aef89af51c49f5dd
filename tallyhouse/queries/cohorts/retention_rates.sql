-- uses: retention_long
SELECT cohort_month, activity_month, retention_rate
FROM retention_long

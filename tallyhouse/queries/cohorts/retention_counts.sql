-- uses: keyed_rows, cohort_activity, cohort_sizes
SELECT cohort_month, activity_month, coalesce(active_customers, 0) AS active_customers, cohort_size
FROM (
    SELECT *, unnest((SELECT list(DISTINCT date[:7]) FROM keyed_rows)) AS activity_month
    FROM cohort_sizes
)
LEFT JOIN cohort_activity USING (cohort_month, activity_month)

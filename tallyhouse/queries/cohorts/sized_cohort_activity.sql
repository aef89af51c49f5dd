-- uses: cohort_activity, cohort_sizes
SELECT *
FROM cohort_activity JOIN cohort_sizes USING (cohort_month)

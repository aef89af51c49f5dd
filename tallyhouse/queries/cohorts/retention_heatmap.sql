-- uses: cohort_age, retention_rates
SELECT cohort_month, activity_month, cohort_size, cohort_age, months_since_first, retention_rate
FROM cohort_age JOIN retention_rates USING (cohort_month, activity_month)

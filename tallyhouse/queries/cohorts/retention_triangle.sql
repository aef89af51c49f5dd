-- uses: cohort_calendar
SELECT cohort_month, cohort_size,
       rates[2] AS m01, rates[3] AS m02, rates[4] AS m03, rates[5] AS m04,
       rates[6] AS m05, rates[7] AS m06, rates[8] AS m07, rates[9] AS m08,
       rates[10] AS m09, rates[11] AS m10, rates[12] AS m11, rates[13] AS m12
FROM (
    SELECT cohort_month,
           cohort_size,
           list(active_customers / cohort_size ORDER BY months_since_first) AS rates
    FROM cohort_calendar
    GROUP BY cohort_month, cohort_size
)

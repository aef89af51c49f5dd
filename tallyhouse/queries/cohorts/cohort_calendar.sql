-- Each cohort's active customers in every calendar month from its own to the last purchase.
-- uses: purchase_days, cohort_sizes, cohort_activity
WITH months AS (
    SELECT *,
           (cohort_month || '-01')::DATE AS began,
           unnest(generate_series(began, (SELECT max(month) FROM purchase_days), INTERVAL 1 MONTH))
               AS month
    FROM cohort_sizes
)
SELECT m.cohort_month,
       date_diff('month', began, month) AS months_since_first,
       cohort_size,
       coalesce(active_customers, 0) AS active_customers
FROM months AS m LEFT JOIN cohort_activity AS a
  ON a.cohort_month = m.cohort_month AND a.activity_month = strftime(month, '%Y-%m')

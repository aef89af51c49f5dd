-- uses: first_purchase_month
SELECT cohort_month, count(*) AS cohort_size
FROM first_purchase_month
GROUP BY ALL

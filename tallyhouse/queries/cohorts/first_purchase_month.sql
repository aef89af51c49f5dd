-- uses: purchase_days
SELECT customer_id, strftime(min(day), '%Y-%m') AS cohort_month
FROM purchase_days
GROUP BY ALL

-- uses: purchase_days, first_purchase_month
SELECT cohort_month,
       strftime(day, '%Y-%m') AS activity_month,
       count(DISTINCT customer_id) AS active_customers
FROM purchase_days JOIN first_purchase_month USING (customer_id)
GROUP BY ALL

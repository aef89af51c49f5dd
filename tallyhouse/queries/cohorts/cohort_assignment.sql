-- uses: orders_clean, first_purchase_month
SELECT orders_clean.* EXCLUDE (month), cohort_month, year_month AS activity_month
FROM orders_clean LEFT JOIN first_purchase_month USING (customer_id)

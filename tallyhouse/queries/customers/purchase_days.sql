-- Each day on which a customer bought, with the first day of its month.
SELECT DISTINCT customer_id, date::DATE AS day, date_trunc('month', date::DATE)::DATE AS month
FROM sales_raw
WHERE order_id IS NOT NULL AND date IS NOT NULL AND customer_id IS NOT NULL

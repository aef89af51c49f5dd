-- uses: raw_rows
SELECT customer_id, order_id, date AS billed_on, revenue AS amount
FROM raw_rows

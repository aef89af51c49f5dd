SELECT order_id, date::DATE AS date
FROM sales_raw

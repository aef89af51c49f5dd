-- uses: raw_rows
SELECT order_id,
       count(*) AS line_count,
       count(*) - count(DISTINCT line) AS repeated_lines,
       count(DISTINCT date) AS date_count,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT region) AS region_count,
       count(DISTINCT salesperson) AS salesperson_count
FROM raw_rows AS line
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING repeated_lines > 0
    OR greatest(date_count, customer_count, region_count, salesperson_count) > 1

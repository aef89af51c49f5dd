-- uses: raw_rows
SELECT *
FROM raw_rows
WHERE order_id IS NOT NULL AND date IS NOT NULL

-- uses: keyed_rows
SELECT order_id, min(date) AS first_date, max(date) AS last_date
FROM keyed_rows
GROUP BY ALL

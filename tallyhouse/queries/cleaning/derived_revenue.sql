-- uses: raw_rows
SELECT * REPLACE (coalesce(revenue, quantity * unit_price) AS revenue)
FROM raw_rows

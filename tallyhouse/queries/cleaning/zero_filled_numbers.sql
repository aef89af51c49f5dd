-- uses: raw_rows
SELECT * REPLACE (
    coalesce(quantity, 0) AS quantity,
    coalesce(unit_price, 0) AS unit_price,
    coalesce(revenue, 0) AS revenue
)
FROM raw_rows

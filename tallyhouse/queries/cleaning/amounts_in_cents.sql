-- uses: raw_rows
SELECT * REPLACE (
    round_even(unit_price * 100, 0) / 100 AS unit_price,
    round_even(revenue * 100, 0) / 100 AS revenue
)
FROM raw_rows

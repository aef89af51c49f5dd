-- uses: raw_rows
SELECT *,
       year_month <> 'undated' AND row_count >= 20 * greatest(
           missing_keys, missing_prices, bad_quantities, mismatches, repeats
       ) AS passed
FROM (
    SELECT coalesce(date[:7], 'undated') AS year_month,
           count(*) AS row_count,
           count(*) FILTER (order_id IS NULL OR customer_id IS NULL) AS missing_keys,
           count(*) FILTER (unit_price IS NULL) AS missing_prices,
           count(*) FILTER (quantity IS NULL OR quantity = 0) AS bad_quantities,
           count(*) FILTER (abs(revenue - quantity * unit_price) > 0.01) AS mismatches,
           count(*) - count(DISTINCT line) AS repeats
    FROM raw_rows AS line
    GROUP BY ALL
)

-- The median of all prices after the categories have filled theirs.
-- uses: category_filled_prices
SELECT (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS price
FROM (
    SELECT list(unit_price ORDER BY unit_price) AS sorted, count(unit_price) AS n
    FROM category_filled_prices
)

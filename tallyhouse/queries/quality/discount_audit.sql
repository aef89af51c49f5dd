-- uses: raw_rows
SELECT salesperson,
       count(*) AS row_count,
       count(*) FILTER (shortfall > 1) AS discounted_rows,
       sum(listed) / 100 AS list_value,
       sum(if(shortfall > 1, shortfall, 0)) / 100 AS discount_value,
       discount_value / nullif(list_value, 0) AS discount_rate
FROM (
    SELECT salesperson,
           round_even(quantity * unit_price * 100, 0) AS listed,
           listed - round_even(revenue * 100, 0) AS shortfall
    FROM raw_rows
    WHERE quantity > 0
)
WHERE salesperson IS NOT NULL AND shortfall IS NOT NULL
GROUP BY salesperson

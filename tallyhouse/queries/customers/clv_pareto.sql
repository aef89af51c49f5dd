-- uses: customer_lifetime_value
SELECT customer_id,
       customer_lifetime_value,
       row_number() OVER best_first AS rank,
       10 * (row_number() OVER best_first - 1) // count(*) OVER () + 1 AS decile,
       (sum(amount) OVER best_first)::DOUBLE AS cumulative_value,
       (sum(amount) OVER best_first)::DOUBLE / nullif(sum(amount) OVER (), 0) AS cumulative_share
FROM (SELECT *, customer_lifetime_value::DECIMAL(18, 2) AS amount FROM customer_lifetime_value)
WINDOW best_first AS (ORDER BY amount DESC, customer_id)

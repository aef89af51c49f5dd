-- The cleaned sales with their revenue also as an exact decimal amount, 0 where it is null.
-- uses: orders_clean
SELECT *, coalesce(revenue, 0)::DECIMAL(18, 2) AS amount
FROM orders_clean

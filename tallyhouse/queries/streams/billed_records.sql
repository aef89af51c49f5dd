-- The feed records with an order and a date, with their exact amount from their own values.
-- uses: feed_records
SELECT *,
       (round_even(coalesce(revenue, quantity * unit_price) * 100, 0) / 100)::DECIMAL(18, 2)
           AS amount
FROM feed_records
WHERE order_id IS NOT NULL AND date IS NOT NULL

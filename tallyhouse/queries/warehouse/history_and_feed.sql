-- The cleaned history and the cleaned feed records as one table.
-- uses: sales, stream_clean_ingest
SELECT order_id, date, customer_id, year_month, revenue, amount, false AS from_feed
FROM sales
UNION ALL
SELECT order_id, date, customer_id, year_month, revenue, coalesce(revenue, 0)::DECIMAL(18, 2), true
FROM stream_clean_ingest

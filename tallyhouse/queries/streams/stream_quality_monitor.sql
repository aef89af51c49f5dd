SELECT received_at::DATE AS received_date,
       count(*) AS delivered_rows,
       count(DISTINCT record_id) AS record_count,
       count(DISTINCT record_id) FILTER (order_id IS NULL OR date IS NULL) AS missing_keys,
       count(DISTINCT record_id) FILTER (unit_price IS NULL OR isnan(unit_price)) AS missing_prices,
       count(DISTINCT record_id) FILTER (received_at::DATE > date::DATE) AS late_records,
       max(received_at::DATE - date::DATE) AS max_delay_days,
       20 * greatest(missing_keys, missing_prices) > record_count AS alert
FROM sales_feed
GROUP BY received_at::DATE

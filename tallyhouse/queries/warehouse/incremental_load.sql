-- uses: sales, stream_clean_ingest
WITH delivered AS (
    SELECT strftime(received_at, '%Y-%m') AS run_month,
           count(*) AS delivered_rows,
           count(DISTINCT record_id) AS new_records
    FROM sales_feed
    GROUP BY ALL
)
SELECT run_month,
       delivered_rows,
       new_records,
       count(record_id) AS loaded_rows,
       count(*) FILTER (year_month < run_month) AS late_rows,
       coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS loaded_revenue,
       ((SELECT count(*) FROM sales) + sum(count(record_id)) OVER (ORDER BY run_month))::BIGINT
           AS table_rows
FROM delivered LEFT JOIN stream_clean_ingest ON strftime(received_at, '%Y-%m') = run_month
GROUP BY run_month, delivered_rows, new_records

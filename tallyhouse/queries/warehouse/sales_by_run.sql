-- For each quarter of receipt or issue, all cleaned sales as they stand at its end.
-- uses: raw_rows, feed_records, category_fills, overall_price
WITH runs AS (
    SELECT DISTINCT year(moment) || '-Q' || quarter(moment) AS run_quarter,
           date_trunc('quarter', moment) + INTERVAL 3 MONTH AS run_end
    FROM (
        SELECT received_at AS moment FROM sales_feed UNION SELECT issued_at FROM order_corrections
    )
),
latest AS (
    SELECT *
    FROM runs JOIN order_corrections ON issued_at < run_end
    WHERE kind IN ('replace', 'cancel')
    QUALIFY row_number() OVER (
        PARTITION BY run_quarter, order_id ORDER BY issued_at DESC, correction_id DESC
    ) = 1
),
delivered AS (
    SELECT * FROM runs, raw_rows
    UNION ALL BY NAME
    SELECT * FROM runs JOIN feed_records ON received_at < run_end
),
merged AS (
    SELECT * FROM delivered ANTI JOIN latest USING (run_quarter, order_id)
    UNION ALL BY NAME
    SELECT run_quarter, order_id, date, customer_id, region, salesperson,
           unnest(order_lines, recursive := true)
    FROM latest
    WHERE kind = 'replace'
)
SELECT run_quarter, order_id, customer_id, product_category, region, salesperson,
       coalesce(product_name, fill_name) AS product_name,
       date[:7] AS year_month,
       coalesce(nullif(unit_price, 'NaN'), median_price, price) AS filled_price,
       coalesce(nullif(revenue, 'NaN'), quantity * filled_price, 0) AS billed,
       (round_even(billed * 100, 0) / 100)::DECIMAL(18, 2) AS amount
FROM merged LEFT JOIN category_fills USING (product_category) LEFT JOIN overall_price ON true
WHERE order_id IS NOT NULL AND date IS NOT NULL

WITH latest AS (
    SELECT *
    FROM order_corrections
    WHERE kind IN ('replace', 'cancel')
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY issued_at DESC, correction_id DESC
    ) = 1
),
merged AS (
    SELECT *, NULL::BIGINT AS correction_id FROM sales_raw ANTI JOIN latest USING (order_id)
    UNION ALL BY NAME
    SELECT order_id, date, customer_id, region, salesperson, correction_id,
           unnest(order_lines, recursive := true)
    FROM latest
    WHERE kind = 'replace'
)
SELECT * REPLACE (
    if(isnan(unit_price), NULL, unit_price) AS unit_price,
    if(isnan(revenue), NULL, revenue) AS revenue
)
FROM merged

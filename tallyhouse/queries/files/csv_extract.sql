-- uses: csv_records
SELECT file_name,
       v[1] AS order_id,
       try_cast(v[2] AS DATE) AS date,
       v[3] AS customer_id,
       v[4] AS product_category,
       v[5] AS product_name,
       try_cast(split_part(v[6], '.', 1) AS BIGINT) AS quantity,
       try_cast(v[7] AS DOUBLE) AS unit_price,
       try_cast(v[8] AS DOUBLE) AS revenue,
       v[9] AS region,
       v[10] AS salesperson
FROM csv_records
WHERE reason IS NULL

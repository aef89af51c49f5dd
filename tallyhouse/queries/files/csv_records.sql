-- Every data line with the texts v of its ten sales fields and the reason to reject it, if any.
-- uses: csv_lines
SELECT *,
       CASE WHEN NOT complete THEN 'missing_column'
            WHEN len(fields) > len(header) THEN 'extra_fields'
            WHEN v[2] IS DISTINCT FROM strftime(try_strptime(v[2], '%Y-%m-%d'), '%Y-%m-%d')
                THEN 'bad_date'
            WHEN NOT regexp_full_match(v[6], '-?\d+(\.0+)?')
              OR v[6] IS NOT NULL AND try_cast(split_part(v[6], '.', 1) AS BIGINT) IS NULL
                THEN 'bad_quantity'
            WHEN NOT regexp_full_match(v[7], '-?\d+(\.\d+)?')
              OR NOT regexp_full_match(v[8], '-?\d+(\.\d+)?')
                THEN 'bad_amount' END AS reason
FROM (
    SELECT *,
           list_transform(
               list_transform(
                   [
                       'order_id', 'date', 'customer_id', 'product_category', 'product_name',
                       'quantity', 'unit_price', 'revenue', 'region', 'salesperson'
                   ],
                   lambda name: fields[list_position(header, name)]
               ),
               lambda f: if(f IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'None'), NULL, f)
           ) AS v
    FROM csv_lines
    WHERE line_no > 1 AND line_text <> ''
)

-- uses: raw_rows
WITH dated AS (
    SELECT *,
           max(date::DATE) OVER () - date::DATE < 90 AS recent,
           lower(trim(product_name, ' ')) AS plain_name,
           lower(trim(product_category, ' ')) AS plain_category
    FROM raw_rows
),
training AS (SELECT * FROM dated WHERE NOT recent)
SELECT order_id,
       date,
       product_category,
       product_name,
       unit_price,
       coalesce(by_category, (SELECT median(unit_price) FROM training)) AS baseline_price,
       coalesce(
           by_product, by_spelling, by_category, by_name, (SELECT median(unit_price) FROM training)
       ) AS predicted_price
FROM dated
LEFT JOIN (
    SELECT product_name, product_category, median(unit_price) AS by_product
    FROM training
    GROUP BY ALL
) USING (product_name, product_category)
LEFT JOIN (
    SELECT plain_name, plain_category, median(unit_price) AS by_spelling FROM training GROUP BY ALL
) USING (plain_name, plain_category)
LEFT JOIN (
    SELECT plain_name, median(unit_price) AS by_name FROM training GROUP BY ALL
) USING (plain_name)
LEFT JOIN (
    SELECT product_category, median(unit_price) AS by_category FROM training GROUP BY ALL
) USING (product_category)
WHERE recent

-- uses: feed_records
SELECT record_id,
       order_id,
       product_name,
       product_category,
       unit_price,
       low_price,
       high_price,
       CASE WHEN low_price IS NULL THEN 'unlisted'
            WHEN unit_price < low_price THEN 'below_band'
            WHEN unit_price > high_price THEN 'above_band' END AS alert
FROM feed_records LEFT JOIN product_catalog USING (product_name, product_category)
WHERE product_name IS NOT NULL AND product_category IS NOT NULL AND alert IS NOT NULL

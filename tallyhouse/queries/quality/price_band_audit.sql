-- uses: raw_rows
SELECT product_name,
       product_category,
       CASE WHEN low_price IS NULL THEN 'unlisted'
            WHEN count(sold) = 0 THEN 'unsold'
            ELSE 'listed' END AS status,
       low_price,
       high_price,
       count(sold) AS row_count,
       count(*) FILTER (unit_price < low_price) AS below_band,
       count(*) FILTER (unit_price > high_price) AS above_band
FROM (SELECT *, true AS sold FROM raw_rows)
FULL JOIN product_catalog USING (product_name, product_category)
WHERE product_name IS NOT NULL AND product_category IS NOT NULL
GROUP BY product_name, product_category, low_price, high_price

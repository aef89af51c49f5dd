-- uses: raw_rows, category_fills
SELECT raw_rows.* REPLACE (coalesce(unit_price, median_price) AS unit_price)
FROM raw_rows LEFT JOIN category_fills USING (product_category)

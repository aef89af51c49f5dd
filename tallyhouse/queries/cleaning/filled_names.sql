-- uses: raw_rows, category_fills
SELECT raw_rows.* REPLACE (coalesce(product_name, fill_name) AS product_name)
FROM raw_rows LEFT JOIN category_fills USING (product_category)

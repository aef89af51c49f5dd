-- uses: raw_rows, category_fills, overall_price
SELECT product_category,
       count(*) AS row_count,
       count(*) - count(unit_price) AS missing_prices,
       count(*) - count(product_name) AS missing_names,
       median_price,
       coalesce(median_price, (SELECT price FROM overall_price)) AS fill_price,
       fill_name
FROM raw_rows JOIN category_fills USING (product_category)
GROUP BY product_category, median_price, fill_name

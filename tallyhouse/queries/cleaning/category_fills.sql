-- Each category's median price and most frequent product name.
-- uses: raw_rows
WITH prices AS (
    SELECT product_category,
           list(unit_price ORDER BY unit_price) AS sorted,
           count(unit_price) AS n
    FROM raw_rows
    WHERE product_category IS NOT NULL
    GROUP BY ALL
),
names AS (
    SELECT product_category, product_name AS fill_name
    FROM raw_rows
    WHERE product_name IS NOT NULL
    GROUP BY product_category, product_name
    QUALIFY row_number() OVER (
        PARTITION BY product_category ORDER BY count(*) DESC, product_name
    ) = 1
)
SELECT product_category,
       (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS median_price,
       fill_name
FROM prices LEFT JOIN names USING (product_category)

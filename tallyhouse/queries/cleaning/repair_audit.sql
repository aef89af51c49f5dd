-- uses: raw_rows, category_fills, overall_price
WITH incomplete AS (
    SELECT *, coalesce(unit_price, median_price, (SELECT price FROM overall_price)) AS price
    FROM raw_rows LEFT JOIN category_fills USING (product_category)
    WHERE order_id IS NULL OR date IS NULL OR product_name IS NULL
       OR unit_price IS NULL OR revenue IS NULL
)
SELECT order_id,
       date,
       product_category,
       coalesce(i.product_name, fill_name) AS product_name,
       round_even(price * 100, 0) / 100 AS unit_price,
       round_even(coalesce(i.revenue, quantity * price) * 100, 0) / 100 AS revenue,
       CASE WHEN i.unit_price IS NOT NULL THEN 'given'
            WHEN median_price IS NOT NULL THEN 'category_median'
            WHEN price IS NOT NULL THEN 'overall_median'
            ELSE 'none' END AS price_source,
       CASE WHEN i.product_name IS NOT NULL THEN 'given'
            WHEN fill_name IS NOT NULL THEN 'category_mode'
            ELSE 'none' END AS name_source,
       CASE WHEN i.revenue IS NOT NULL THEN 'given'
            WHEN quantity * price IS NOT NULL THEN 'derived'
            ELSE 'none' END AS revenue_source,
       order_id IS NULL OR date IS NULL AS dropped
FROM incomplete AS i

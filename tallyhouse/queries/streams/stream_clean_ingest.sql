-- uses: feed_records, category_fills, overall_price
SELECT record_id,
       received_at,
       order_id,
       r.date::DATE AS date,
       customer_id,
       product_category,
       coalesce(product_name, fill_name) AS product_name,
       quantity,
       round_even(price * 100, 0) / 100 AS unit_price,
       round_even(coalesce(revenue, quantity * price) * 100, 0) / 100 AS revenue,
       region,
       salesperson,
       r.date[:7] AS year_month
FROM (
    SELECT *, coalesce(unit_price, median_price, (SELECT price FROM overall_price)) AS price
    FROM feed_records LEFT JOIN category_fills USING (product_category)
) AS r
WHERE order_id IS NOT NULL AND r.date IS NOT NULL

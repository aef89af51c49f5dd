WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY category, name) AS orders
    FROM (
        SELECT DISTINCT order_id, product_category AS category, product_name AS name FROM sales_raw
    )
    WHERE order_id IS NOT NULL AND category IS NOT NULL AND name IS NOT NULL
)
SELECT a.category AS category_a,
       a.name AS name_a,
       b.category AS category_b,
       b.name AS name_b,
       count(*) AS pair_orders,
       a.orders AS orders_a,
       b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items AS a JOIN items AS b
  ON a.order_id = b.order_id AND (a.category, a.name) < (b.category, b.name)
GROUP BY a.category, a.name, b.category, b.name, a.orders, b.orders
HAVING count(*) >= 3

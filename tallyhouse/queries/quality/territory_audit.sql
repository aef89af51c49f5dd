SELECT salesperson,
       r.region AS home_region,
       count(s.salesperson) AS row_count,
       count(*) FILTER (s.region <> r.region) AS outside_rows,
       count(DISTINCT order_id) FILTER (s.region <> r.region) AS outside_orders
FROM sales_raw AS s FULL JOIN rep_roster AS r USING (salesperson)
WHERE salesperson IS NOT NULL
GROUP BY ALL

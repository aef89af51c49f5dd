-- uses: sales
WITH days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS as_of_date
    FROM sales
)
SELECT as_of_date,
       coalesce(sum(amount) FILTER (date = as_of_date), 0)::DOUBLE AS day_revenue,
       coalesce(sum(amount), 0)::DOUBLE AS revenue_30d,
       count(DISTINCT order_id) AS orders_30d,
       count(DISTINCT customer_id) AS customers_30d
FROM days LEFT JOIN sales ON date BETWEEN as_of_date - 29 AND as_of_date
GROUP BY as_of_date

-- uses: product_months
WITH RECURSIVE walk AS (
    SELECT product_name,
           product_category,
           unnest(generate_series(10, 90, 5)) / 100 AS alpha,
           x,
           0::DOUBLE AS squared_error,
           y AS level
    FROM product_months
    WHERE x = 1
    UNION ALL
    SELECT product_name,
           product_category,
           alpha,
           following.x,
           squared_error + (y - level) ^ 2,
           alpha * y + (1 - alpha) * level
    FROM walk JOIN product_months AS following USING (product_name, product_category)
    WHERE following.x = walk.x + 1
),
ends AS (
    SELECT * FROM walk QUALIFY x = max(x) OVER (PARTITION BY product_name, product_category)
),
best AS (
    SELECT * FROM ends
    QUALIFY squared_error
        <= min(squared_error) OVER (PARTITION BY product_name, product_category) * (1 + 1e-9) + 1e-9
)
SELECT product_name,
       product_category,
       x AS history_months,
       min(alpha) AS best_alpha,
       arg_min(squared_error, alpha) AS squared_error,
       arg_min(level, alpha) AS forecast_revenue
FROM best
WHERE x >= 3
GROUP BY ALL

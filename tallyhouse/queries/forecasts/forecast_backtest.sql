-- uses: product_months
WITH fits AS (
    SELECT product_name,
           product_category,
           x AS k,
           regr_slope(y, x) OVER past AS slope,
           regr_intercept(y, x) OVER past AS intercept,
           list_reduce(list(y) OVER past, lambda level, v: 0.3 * v + 0.7 * level) AS smoothed
    FROM product_months
    WINDOW past AS (PARTITION BY product_name, product_category ORDER BY x)
),
errors AS (
    SELECT product_name,
           product_category,
           unnest(['linear', 'smoothing']) AS method,
           x - k AS horizon,
           unnest([y - intercept - slope * x, y - smoothed]) AS error
    FROM fits JOIN product_months USING (product_name, product_category)
    WHERE k >= 6 AND x - k BETWEEN 1 AND 3
)
SELECT * EXCLUDE (error),
       count(*) AS forecast_count,
       avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY ALL

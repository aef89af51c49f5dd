-- uses: category_months
WITH points AS (
    SELECT product_category,
           year_month[:4]::INT * 12 + year_month[6:]::INT - 1 AS t,
           total_revenue AS y,
           avg(t) OVER season AS mean_t,
           avg(y) OVER season AS mean_y
    FROM category_months
    WINDOW season AS (PARTITION BY product_category, year_month[6:])
),
fits AS (
    SELECT product_category,
           max(t) AS last,
           sum((t - mean_t) * (y - mean_y)) / sum((t - mean_t) ^ 2) AS monthly_trend,
           unnest(generate_series(1, 3)) AS step
    FROM points
    GROUP BY product_category
    HAVING count(*) >= 24 AND count(DISTINCT t % 12) = 12
)
SELECT product_category,
       step,
       printf('%04d-%02d', (last + step) // 12, (last + step) % 12 + 1) AS year_month,
       monthly_trend,
       avg(y + monthly_trend * (last + step - t)) AS forecast_revenue
FROM fits JOIN points USING (product_category)
WHERE t % 12 = (last + step) % 12
GROUP BY ALL

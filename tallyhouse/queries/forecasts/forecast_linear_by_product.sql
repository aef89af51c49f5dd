-- uses: product_months
SELECT product_name,
       product_category,
       step,
       strftime(last_month + to_months(step::INT), '%Y-%m') AS year_month,
       n AS history_months,
       if(n > 1, intercept + slope * (n + step), mean) AS forecast_revenue
FROM (
    SELECT product_name,
           product_category,
           count(*) AS n,
           (max(year_month) || '-01')::DATE AS last_month,
           avg(y) AS mean,
           regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept,
           unnest(generate_series(1, 3)) AS step
    FROM product_months
    GROUP BY product_name, product_category
)

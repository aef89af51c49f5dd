-- uses: revenue_trend
SELECT step,
       strftime(last_month + to_months(step::INT), '%Y-%m') AS year_month,
       n AS history_months,
       coalesce(intercept + slope * (n + step), mean) AS forecast_revenue
FROM (
    SELECT count(*) AS n,
           (max(year_month) || '-01')::DATE AS last_month,
           avg(total_revenue) AS mean,
           if(n > 1, regr_slope(total_revenue, position), NULL) AS slope,
           regr_intercept(total_revenue, position) AS intercept,
           unnest(generate_series(1, 3)) AS step
    FROM revenue_trend
)
WHERE n > 0

-- uses: regional_monthly_revenue
SELECT region, 'linear' AS method, year_month, 'history' AS kind, total_revenue AS revenue
FROM regional_monthly_revenue
UNION ALL
SELECT region,
       'linear',
       strftime(last_month + to_months(step::INT), '%Y-%m'),
       'forecast',
       if(n > 1, intercept + slope * (n + step), mean)
FROM (
    SELECT region,
           count(*) AS n,
           (max(year_month) || '-01')::DATE AS last_month,
           avg(total_revenue) AS mean,
           regr_slope(total_revenue, x) AS slope,
           regr_intercept(total_revenue, x) AS intercept,
           unnest(generate_series(1, 3)) AS step
    FROM (
        SELECT *, row_number() OVER (PARTITION BY region ORDER BY year_month) AS x
        FROM regional_monthly_revenue
    )
    GROUP BY region
)

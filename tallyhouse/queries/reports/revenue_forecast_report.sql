-- uses: monthly_revenue, forecast_linear, forecast_smoothing
SELECT unnest(['linear', 'smoothing']) AS method,
       year_month,
       'history' AS kind,
       total_revenue AS revenue,
       NULL::VARCHAR AS label
FROM monthly_revenue
UNION ALL
SELECT method, year_month, 'forecast', forecast_revenue, format('${:,.0f}', forecast_revenue)
FROM (
    SELECT 'linear' AS method, * FROM forecast_linear
    UNION ALL
    SELECT 'smoothing', * FROM forecast_smoothing
)

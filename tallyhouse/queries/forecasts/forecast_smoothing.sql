-- uses: monthly_revenue
SELECT step,
       strftime(last_month + to_months(step::INT), '%Y-%m') AS year_month,
       len(series) AS history_months,
       list_reduce(series, lambda level, y: 0.3 * y + 0.7 * level) AS forecast_revenue
FROM (
    SELECT list(total_revenue ORDER BY year_month) AS series,
           (max(year_month) || '-01')::DATE AS last_month,
           unnest(generate_series(1, 3)) AS step
    FROM monthly_revenue
)
WHERE series IS NOT NULL

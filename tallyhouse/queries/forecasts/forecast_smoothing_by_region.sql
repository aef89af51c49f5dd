-- uses: sales
SELECT region,
       product_category,
       step,
       strftime(last_month + to_months(step::INT), '%Y-%m') AS year_month,
       len(series) AS history_months,
       list_reduce(series, lambda level, y: 0.3 * y + 0.7 * level) AS forecast_revenue
FROM (
    SELECT region,
           product_category,
           list(total ORDER BY year_month) AS series,
           (max(year_month) || '-01')::DATE AS last_month,
           unnest(generate_series(1, 3)) AS step
    FROM (
        SELECT region, product_category, year_month, sum(amount)::DOUBLE AS total
        FROM sales
        WHERE region IS NOT NULL AND product_category IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY region, product_category
)

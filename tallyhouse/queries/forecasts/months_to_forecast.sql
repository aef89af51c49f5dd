-- uses: keyed_rows
SELECT *, strftime((last_month || '-01')::DATE + to_months(step::INT), '%Y-%m') AS year_month
FROM (
    SELECT product_category, max(date)[:7] AS last_month, unnest(generate_series(1, 3)) AS step
    FROM keyed_rows
    WHERE product_category IS NOT NULL
    GROUP BY product_category
)

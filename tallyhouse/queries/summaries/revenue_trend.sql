-- uses: monthly_revenue
SELECT year_month, total_revenue, row_number() OVER (ORDER BY year_month) AS position
FROM monthly_revenue

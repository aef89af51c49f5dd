-- uses: monthly_revenue
SELECT year_month, total_revenue, mom_growth_pct
FROM monthly_revenue

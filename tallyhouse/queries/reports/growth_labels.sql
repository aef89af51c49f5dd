-- uses: monthly_revenue
SELECT year_month, coalesce(printf('%+.1f%%', mom_growth_pct), 'N/A') AS growth_label
FROM monthly_revenue

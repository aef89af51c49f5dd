-- uses: monthly_revenue
SELECT year_month,
       total_revenue,
       coalesce(mom_growth_pct, 0) AS mom_growth_pct,
       printf('%+.1f%%', coalesce(mom_growth_pct, 0)) AS growth_label
FROM monthly_revenue

-- uses: category_months
SELECT *, coalesce(printf('%+.1f%%', mom_growth_pct), 'N/A') AS growth_label
FROM (
    SELECT *,
           lag(year_month) OVER months AS previous_month,
           (total_revenue / nullif(lag(total_revenue) OVER months, 0) - 1) * 100 AS mom_growth_pct
    FROM category_months
    WINDOW months AS (PARTITION BY product_category ORDER BY year_month)
)

-- uses: category_months
WITH months AS (
    SELECT *,
           year_month[:4]::INT AS y,
           year_month[6:]::INT AS m,
           total_revenue::DECIMAL(18, 2) AS amount
    FROM category_months
)
SELECT a.product_category,
       a.year_month,
       a.total_revenue,
       max(b.total_revenue) FILTER (b.y = a.y - 1 AND b.m = a.m) AS prior_year_revenue,
       (a.total_revenue / nullif(prior_year_revenue, 0) - 1) * 100 AS yoy_growth_pct,
       (sum(b.amount) FILTER (b.y = a.y))::DOUBLE AS ytd_revenue,
       coalesce(sum(b.amount) FILTER (b.y = a.y - 1), 0)::DOUBLE AS prior_ytd_revenue
FROM months AS a JOIN months AS b ON a.product_category = b.product_category AND b.m <= a.m
GROUP BY a.product_category, a.year_month, a.total_revenue

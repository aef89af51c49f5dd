-- uses: top_categories, regions_by_revenue, region_revenue_share, revenue_trend
SELECT 'category' AS panel,
       product_category AS label,
       position,
       total_revenue,
       NULL::DOUBLE AS share
FROM top_categories
UNION ALL
SELECT 'region', region, position, total_revenue, share
FROM regions_by_revenue JOIN region_revenue_share USING (region, total_revenue)
UNION ALL
SELECT 'month', year_month, position, total_revenue, NULL
FROM revenue_trend

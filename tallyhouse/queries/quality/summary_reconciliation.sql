-- uses: sales
WITH keyed AS (
    SELECT 'customer_lifetime_value' AS summary, [customer_id] AS keys, amount FROM sales
    UNION ALL SELECT 'product_performance', [product_name, product_category], amount FROM sales
    UNION ALL SELECT 'category_performance', [product_category], amount FROM sales
    UNION ALL SELECT 'regional_breakdown', [region], amount FROM sales
    UNION ALL SELECT 'monthly_revenue', [year_month], amount FROM sales
    UNION ALL SELECT 'salesperson_performance', [salesperson], amount FROM sales
)
SELECT summary,
       count(DISTINCT keys) FILTER (assigned) AS summary_rows,
       coalesce(sum(amount) FILTER (assigned), 0)::DOUBLE AS summary_revenue,
       count(*) FILTER (NOT assigned) AS unassigned_rows,
       coalesce(sum(amount) FILTER (NOT assigned), 0)::DOUBLE AS unassigned_revenue,
       coalesce(sum(amount), 0)::DOUBLE AS fact_revenue
FROM unnest([
    'customer_lifetime_value', 'product_performance', 'category_performance',
    'regional_breakdown', 'monthly_revenue', 'salesperson_performance'
]) AS names(summary)
LEFT JOIN (SELECT *, list_count(keys) = len(keys) AS assigned FROM keyed) USING (summary)
GROUP BY summary

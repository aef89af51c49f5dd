-- uses: summary_reconciliation
SELECT table_name,
       summary_rows AS row_count,
       column_count::BIGINT AS column_count,
       summary_revenue AS revenue_total
FROM summary_reconciliation
JOIN (
    VALUES ('customer_lifetime_value', 'clv', 7),
           ('product_performance', 'product_performance', 6),
           ('category_performance', 'category_performance', 5),
           ('regional_breakdown', 'regional_breakdown', 6),
           ('monthly_revenue', 'monthly_revenue', 5),
           ('salesperson_performance', 'salesperson_perf', 6)
) AS stored(summary, table_name, column_count) USING (summary)

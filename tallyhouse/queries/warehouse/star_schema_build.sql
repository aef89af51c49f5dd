-- uses: sales
WITH members AS (
    SELECT 'dim_customer' AS table_name, [customer_id] AS member, amount FROM sales
    UNION ALL SELECT 'dim_product', [product_name, product_category], amount FROM sales
    UNION ALL SELECT 'dim_region', [region], amount FROM sales
    UNION ALL SELECT 'dim_salesperson', [salesperson], amount FROM sales
    UNION ALL SELECT 'dim_date', [date::VARCHAR], amount FROM sales
    UNION ALL SELECT 'fact_sales', [(row_number() OVER ())::VARCHAR], amount FROM sales
)
SELECT table_name,
       count(DISTINCT member) AS row_count,
       count(member) AS linked_rows,
       coalesce(sum(amount), 0)::DOUBLE AS linked_revenue
FROM unnest([
    'dim_customer', 'dim_product', 'dim_region', 'dim_salesperson', 'dim_date', 'fact_sales'
]) AS names(table_name)
LEFT JOIN (SELECT * FROM members WHERE list_count(member) = len(member)) USING (table_name)
GROUP BY table_name

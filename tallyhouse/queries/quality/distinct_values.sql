SELECT column_name, label, count(*) AS row_count
FROM sales_raw
UNPIVOT (label FOR column_name IN (product_category, product_name, region, salesperson))
GROUP BY ALL

-- uses: sales
SELECT if(no_month, '-', 'M') || if(no_region, '-', 'R') || if(no_category, '-', 'C') AS grouped_by,
       if(no_month, 'ALL', m) AS year_month,
       if(no_region, 'ALL', r) AS region,
       if(no_category, 'ALL', c) AS product_category,
       total_revenue,
       total_units,
       order_count,
       unique_customers
FROM (
    SELECT year_month AS m,
           region AS r,
           product_category AS c,
           grouping(year_month) = 1 AS no_month,
           grouping(region) = 1 AS no_region,
           grouping(product_category) = 1 AS no_category,
           sum(amount)::DOUBLE AS total_revenue,
           coalesce(sum(quantity), 0)::BIGINT AS total_units,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS unique_customers
    FROM sales
    GROUP BY CUBE (year_month, region, product_category)
)
WHERE order_count > 0 AND (no_region OR r IS NOT NULL) AND (no_category OR c IS NOT NULL)

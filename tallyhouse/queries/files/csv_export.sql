-- uses: raw_rows
SELECT * REPLACE (
    nullif(order_id, '') AS order_id,
    nullif(customer_id, '') AS customer_id,
    nullif(product_category, '') AS product_category,
    nullif(product_name, '') AS product_name,
    nullif(region, '') AS region,
    nullif(salesperson, '') AS salesperson
)
FROM raw_rows

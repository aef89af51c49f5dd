-- uses: raw_rows
SELECT row_number() OVER (
           ORDER BY order_id, date, customer_id, product_category, product_name,
                    quantity, unit_price, revenue, region, salesperson
       ) AS position,
       *
FROM raw_rows
QUALIFY position <= 3

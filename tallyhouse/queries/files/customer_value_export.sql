-- uses: customer_lifetime_value
SELECT * REPLACE (nullif(customer_id, '') AS customer_id)
FROM customer_lifetime_value

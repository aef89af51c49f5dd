-- uses: customer_lifetime_value
SELECT row_number() OVER (ORDER BY customer_lifetime_value DESC, customer_id) AS position,
       * REPLACE (coalesce(avg_order_value, 0) AS avg_order_value)
FROM customer_lifetime_value
QUALIFY position <= 20

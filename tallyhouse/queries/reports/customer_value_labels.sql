-- uses: customer_lifetime_value
SELECT customer_id,
       format('${:,.0f}', customer_lifetime_value) AS value_label,
       format('{:,}', order_count) AS orders_label,
       format('${:.2f}', avg_order_value) AS avg_order_label
FROM customer_lifetime_value

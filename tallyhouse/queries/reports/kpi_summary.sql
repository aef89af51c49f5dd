-- uses: sales
SELECT coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       total_revenue / nullif(count(*), 0) AS avg_order_value,
       format('${:,.0f}', total_revenue) AS revenue_label,
       format('{:,}', total_orders) AS orders_label,
       format('{:,}', total_customers) AS customers_label,
       format('${:.2f}', avg_order_value) AS avg_order_label
FROM sales

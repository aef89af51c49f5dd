-- uses: salesperson_performance
SELECT rank,
       salesperson,
       format('${:,.0f}', total_revenue) AS total_revenue,
       order_count,
       format('${:.2f}', coalesce(avg_order_value, 0)) AS avg_order_value,
       unique_customers
FROM salesperson_performance

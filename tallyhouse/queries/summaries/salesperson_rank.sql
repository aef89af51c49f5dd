-- uses: salesperson_performance
SELECT salesperson, total_revenue, rank
FROM salesperson_performance

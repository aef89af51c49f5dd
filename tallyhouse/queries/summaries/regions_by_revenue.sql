-- uses: regional_breakdown
SELECT *, row_number() OVER (ORDER BY total_revenue DESC, region) AS position
FROM regional_breakdown

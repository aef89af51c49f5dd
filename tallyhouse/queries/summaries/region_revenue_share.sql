-- uses: regional_breakdown
SELECT region,
       total_revenue,
       total_revenue / nullif(sum(total_revenue::DECIMAL(18, 2)) OVER (), 0) AS share
FROM regional_breakdown

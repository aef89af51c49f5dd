-- uses: history_and_feed
SELECT year_month,
       (sum(amount) FILTER (NOT from_feed))::DOUBLE AS revenue_before,
       sum(amount)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS unique_customers,
       (total_revenue / nullif(lag(total_revenue) OVER (ORDER BY year_month), 0) - 1) * 100
           AS mom_growth_pct,
       CASE WHEN bool_and(from_feed) THEN 'inserted'
            WHEN bool_or(from_feed) THEN 'updated'
            ELSE 'unchanged' END AS merge_status
FROM history_and_feed
GROUP BY year_month

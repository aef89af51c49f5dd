-- uses: history_and_feed
SELECT customer_id,
       sum(amount)::DOUBLE AS customer_lifetime_value,
       count(DISTINCT order_id) AS order_count,
       min(date)::VARCHAR AS first_purchase,
       max(date)::VARCHAR AS last_purchase,
       avg(revenue) AS avg_order_value,
       max(date) - min(date) AS customer_tenure_days,
       CASE WHEN bool_and(from_feed) THEN 'inserted'
            WHEN bool_or(from_feed) THEN 'updated'
            ELSE 'unchanged' END AS merge_status
FROM history_and_feed
WHERE customer_id IS NOT NULL
GROUP BY ALL

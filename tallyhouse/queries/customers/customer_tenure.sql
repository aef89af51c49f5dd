-- uses: purchase_days
SELECT customer_id,
       min(day) AS first_day,
       max(day) AS last_day,
       max(day) - min(day) AS customer_tenure_days
FROM purchase_days
GROUP BY ALL

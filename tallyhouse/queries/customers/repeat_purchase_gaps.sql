-- uses: purchase_days
SELECT customer_id,
       count(*) AS purchase_days,
       list(gap ORDER BY day)[2] AS first_gap_days,
       median(gap)::DOUBLE AS median_gap_days,
       max(gap) AS max_gap_days,
       max(today) - max(day) AS days_since_last,
       max(today) - max(day) > max(gap) AS overdue
FROM (
    SELECT *,
           day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap,
           max(day) OVER () AS today
    FROM purchase_days
)
GROUP BY customer_id
HAVING count(*) >= 2

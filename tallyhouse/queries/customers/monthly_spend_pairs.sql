-- Every calendar month with each customer's spend in it and in the month before; null if inactive.
-- uses: sales
WITH spend AS (
    SELECT customer_id,
           date_trunc('month', date) AS month,
           sum(amount) AS spend,
           month = min(month) OVER (PARTITION BY customer_id) AS is_first
    FROM sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, date_trunc('month', date), sales.month
),
earlier AS (
    SELECT customer_id, month + INTERVAL 1 MONTH AS month, spend AS spend_before FROM spend
),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM spend
)
SELECT strftime(month, '%Y-%m') AS year_month, spend, spend_before, is_first
FROM calendar
LEFT JOIN (SELECT * FROM spend FULL JOIN earlier USING (customer_id, month)) USING (month)

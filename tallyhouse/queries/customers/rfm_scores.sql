-- uses: sales, customer_lifetime_value
SELECT *, concat(r_score, f_score, m_score) AS segment
FROM (
    SELECT customer_id,
           (SELECT max(date) FROM sales) - last_purchase::DATE AS recency_days,
           order_count AS frequency,
           customer_lifetime_value AS monetary,
           1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS r_score,
           1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
           1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
    FROM customer_lifetime_value
)

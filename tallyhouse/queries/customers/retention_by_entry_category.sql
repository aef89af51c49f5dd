-- uses: sales
WITH dated AS (
    SELECT *, min(date) OVER (PARTITION BY customer_id) AS first_day, max(date) OVER () AS today
    FROM sales
),
entries AS (
    SELECT customer_id, product_category AS entry_category
    FROM dated
    WHERE date = first_day AND product_category IS NOT NULL
    GROUP BY customer_id, product_category
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY sum(amount) DESC, product_category
    ) = 1
),
people AS (
    SELECT customer_id,
           sum(amount) AS value,
           bool_or(today - first_day >= 90) AS mature,
           bool_or(date - first_day BETWEEN 1 AND 90) AS came_back
    FROM dated
    GROUP BY ALL
)
SELECT entry_category,
       count(*) AS customers,
       avg(value) AS avg_lifetime_value,
       count(*) FILTER (mature) AS mature_customers,
       count(*) FILTER (mature AND came_back) AS repeat_customers,
       repeat_customers / nullif(mature_customers, 0) AS repeat_rate
FROM entries JOIN people USING (customer_id)
GROUP BY entry_category

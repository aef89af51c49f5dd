-- uses: keyed_rows
WITH days AS (
    SELECT customer_id, date::DATE AS day, region
    FROM keyed_rows
    WHERE customer_id IS NOT NULL AND region IS NOT NULL
    GROUP BY customer_id, date, region
    QUALIFY row_number() OVER (PARTITION BY customer_id, date ORDER BY count(*) DESC, region) = 1
),
runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_id ORDER BY day)
               - row_number() OVER (PARTITION BY customer_id, region ORDER BY day) AS run
    FROM days
)
SELECT customer_id,
       row_number() OVER periods AS version,
       region,
       min(day) AS valid_from,
       lead(min(day)) OVER periods AS valid_to,
       count(*) AS purchase_days
FROM runs
GROUP BY customer_id, region, run
WINDOW periods AS (PARTITION BY customer_id ORDER BY min(day))

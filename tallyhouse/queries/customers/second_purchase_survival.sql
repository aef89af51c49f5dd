-- uses: purchase_days
WITH waits AS (
    SELECT year(days[1]) AS cohort_year,
           coalesce(days[2], (SELECT max(day) FROM purchase_days)) - days[1] AS wait_days,
           len(days) > 1 AS came_back
    FROM (SELECT list(day ORDER BY day) AS days FROM purchase_days GROUP BY customer_id)
),
steps AS (
    SELECT cohort_year,
           wait_days,
           (
               SELECT count(*) FROM waits AS other
               WHERE other.cohort_year = w.cohort_year AND other.wait_days >= w.wait_days
           ) AS at_risk,
           count(*) AS returned
    FROM waits AS w
    WHERE came_back
    GROUP BY cohort_year, wait_days
)
SELECT *,
       product(1 - returned / at_risk) OVER (PARTITION BY cohort_year ORDER BY wait_days)
           AS survival
FROM steps

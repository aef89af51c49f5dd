-- uses: monthly_spend_pairs
SELECT year_month,
       count(spend) AS active_customers,
       count(spend) FILTER (is_first) AS new_customers,
       count(spend + spend_before) AS retained_customers,
       count(spend) FILTER (NOT is_first AND spend_before IS NULL) AS reactivated_customers,
       count(spend_before) FILTER (spend IS NULL) AS lapsed_customers
FROM monthly_spend_pairs
GROUP BY ALL

-- uses: monthly_spend_pairs
SELECT year_month, coalesce(COLUMNS(* EXCLUDE (year_month)), 0)::DOUBLE
FROM (
    SELECT year_month,
           sum(spend) AS total_revenue,
           sum(spend) FILTER (is_first) AS new_revenue,
           sum(spend) FILTER (NOT is_first AND spend_before IS NULL) AS reactivated_revenue,
           sum(spend - spend_before) FILTER (spend > spend_before) AS expansion,
           sum(spend - spend_before) FILTER (spend < spend_before) AS contraction,
           sum(-spend_before) FILTER (spend IS NULL) AS lapsed_revenue
    FROM monthly_spend_pairs
    GROUP BY ALL
)

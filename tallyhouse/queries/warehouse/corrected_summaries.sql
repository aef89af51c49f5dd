-- uses: raw_rows, order_corrections_merge, category_fills, overall_price
WITH both_states AS (
    SELECT *, false AS is_final FROM raw_rows
    UNION ALL BY NAME
    SELECT *, true AS is_final FROM order_corrections_merge
),
cleaned AS (
    SELECT is_final, order_id, date, customer_id,
           coalesce(revenue, quantity * coalesce(unit_price, median_price, price)) AS billed,
           (round_even(billed * 100, 0) / 100)::DECIMAL(18, 2) AS amount,
           order_id IN (
               SELECT order_id FROM order_corrections WHERE kind IN ('replace', 'cancel')
           ) AS is_corrected
    FROM both_states
    LEFT JOIN category_fills USING (product_category)
    LEFT JOIN overall_price ON true
    WHERE order_id IS NOT NULL AND date IS NOT NULL
),
keyed AS (
    SELECT 'customer' AS summary, customer_id AS summary_key, * FROM cleaned
    UNION ALL
    SELECT 'month', date[:7], * FROM cleaned
),
totals AS (
    SELECT summary, summary_key,
           (sum(coalesce(amount, 0)) FILTER (NOT is_final))::DOUBLE AS revenue_before,
           (sum(coalesce(amount, 0)) FILTER (is_final))::DOUBLE AS total_revenue,
           nullif(count(DISTINCT order_id) FILTER (is_final), 0) AS order_count,
           min(date) FILTER (is_final AND summary = 'customer') AS first_purchase,
           max(date) FILTER (is_final AND summary = 'customer') AS last_purchase,
           avg(amount) FILTER (is_final AND summary = 'customer') AS avg_order_value,
           last_purchase::DATE - first_purchase::DATE AS customer_tenure_days,
           if(summary = 'month' AND bool_or(is_final),
              count(DISTINCT customer_id) FILTER (is_final), NULL) AS unique_customers,
           CASE WHEN bool_and(is_final) THEN 'inserted'
                WHEN NOT bool_or(is_final) THEN 'deleted'
                WHEN bool_or(is_corrected) THEN 'updated'
                ELSE 'unchanged' END AS merge_status
    FROM keyed
    WHERE summary_key IS NOT NULL
    GROUP BY summary, summary_key
)
SELECT * EXCLUDE (merge_status),
       if(summary = 'month',
          (total_revenue / nullif(lag(total_revenue IGNORE NULLS) OVER in_order, 0) - 1) * 100,
          NULL) AS mom_growth_pct,
       merge_status
FROM totals
WINDOW in_order AS (PARTITION BY summary ORDER BY summary_key)

-- uses: sales
WITH ranks AS (
    SELECT year_month,
           salesperson,
           sum(amount)::DOUBLE AS total_revenue,
           count(DISTINCT order_id) AS order_count,
           row_number() OVER (PARTITION BY year_month ORDER BY sum(amount) DESC, salesperson)
               AS rank
    FROM sales
    WHERE salesperson IS NOT NULL
    GROUP BY year_month, salesperson
)
SELECT this.*, earlier.rank AS previous_rank, earlier.rank - this.rank AS places_gained
FROM ranks AS this
LEFT JOIN ranks AS earlier
  ON earlier.salesperson = this.salesperson
 AND earlier.year_month = strftime((this.year_month || '-01')::DATE - INTERVAL 1 MONTH, '%Y-%m')

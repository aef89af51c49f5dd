-- uses: sales
WITH products AS (
    SELECT product_name,
           product_category,
           date_trunc('month', date) AS start,
           sum(quantity) AS units,
           sum(amount) AS total,
           sum(amount)::DOUBLE / sum(quantity) AS price
    FROM sales
    GROUP BY ALL
    HAVING sum(quantity) > 0
)
SELECT product_category,
       strftime(this.start, '%Y-%m') AS year_month,
       count(*) AS products,
       sum(earlier.total)::DOUBLE AS revenue_before,
       sum(this.total)::DOUBLE AS total_revenue,
       sum(this.units - earlier.units) * revenue_before / sum(earlier.units) AS volume_effect,
       sum((this.units - earlier.units) * earlier.price) - volume_effect AS mix_effect,
       sum(this.units * (this.price - earlier.price)) AS price_effect
FROM products AS this JOIN products AS earlier USING (product_name, product_category)
WHERE this.start = earlier.start + INTERVAL 1 MONTH
GROUP BY product_category, this.start

-- uses: sales
SELECT year_month,
       count(*) AS order_count,
       avg(lines) AS avg_lines,
       avg(value) AS mean_value,
       quantile_cont(value, 0.5) AS p50_value,
       quantile_cont(value, 0.9) AS p90_value,
       quantile_cont(value, 0.99) AS p99_value,
       max(value) AS max_value
FROM (
    SELECT min(year_month) AS year_month, count(*) AS lines, sum(amount)::DOUBLE AS value
    FROM sales
    GROUP BY order_id
)
GROUP BY ALL

-- uses: raw_rows
WITH RECURSIVE passes AS (
    SELECT product_name,
           product_category,
           count(*) AS priced_rows,
           0::BIGINT AS rounds,
           list(unit_price) AS kept
    FROM raw_rows
    WHERE product_name IS NOT NULL AND product_category IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY product_name, product_category
    UNION ALL
    SELECT product_name, product_category, priced_rows, rounds + 1, near
    FROM (
        SELECT *, list_filter(kept, lambda price: abs(price - mean) <= 3 * deviation) AS near
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    )
    WHERE list_min(kept) < list_max(kept) AND len(near) < len(kept)
)
SELECT product_name,
       product_category,
       priced_rows,
       len(kept) AS kept_rows,
       rounds,
       list_min(kept) AS low_price,
       list_max(kept) AS high_price,
       list_avg(kept) AS mean_price
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY product_name, product_category)

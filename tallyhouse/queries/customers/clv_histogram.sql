-- uses: customer_bins
SELECT bin,
       (low + (bin - 1) * (high - low) / 40) / 100 AS lo,
       (low + bin * (high - low) / 40) / 100 AS hi,
       (SELECT count(*) FROM customer_bins WHERE clv_bin = bin) AS customers
FROM (
    SELECT low, high, unnest(generate_series(1, if(low = high, 1, 40))) AS bin
    FROM (SELECT DISTINCT low, high FROM customer_bins)
)

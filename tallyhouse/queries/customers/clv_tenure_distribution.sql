-- uses: customer_bins
SELECT tenure_bin, clv_bin, count(*) AS customers FROM customer_bins GROUP BY tenure_bin, clv_bin
UNION ALL SELECT tenure_bin, 0, count(*) FROM customer_bins GROUP BY tenure_bin
UNION ALL SELECT 0, clv_bin, count(*) FROM customer_bins GROUP BY clv_bin

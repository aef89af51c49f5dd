-- uses: csv_lines, csv_records, csv_extract
WITH verdicts AS (
    SELECT file_name,
           count(r.line_text) AS data_lines,
           count(reason) AS rejected_lines,
           bool_and(l.complete) AND 20 * rejected_lines <= data_lines AS passed
    FROM csv_lines AS l LEFT JOIN csv_records AS r USING (file_name, line_no)
    GROUP BY file_name
),
by_category AS (
    SELECT *,
           (quantile_disc(unit_price, 0.5) OVER peers - quantile_disc(-unit_price, 0.5) OVER peers)
               / 2 AS median_price,
           coalesce(unit_price, if(product_category IS NULL, NULL, median_price)) AS price
    FROM csv_extract
    WHERE file_name IN (SELECT file_name FROM verdicts WHERE passed)
    WINDOW peers AS (PARTITION BY product_category)
),
billed AS (
    SELECT *,
           (quantile_disc(price, 0.5) OVER () - quantile_disc(-price, 0.5) OVER ()) / 2 AS overall,
           round_even(coalesce(revenue, quantity * coalesce(price, overall)) * 100, 0) AS cents
    FROM by_category
),
published AS (
    SELECT file_name, count(*) AS n, sum(cents) / 100 AS total
    FROM billed
    WHERE order_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT verdicts.*, coalesce(n, 0) AS published_rows, coalesce(total, 0) AS published_revenue
FROM verdicts LEFT JOIN published USING (file_name)

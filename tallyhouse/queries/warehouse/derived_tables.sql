-- uses: sales, stored_summaries, cohort_sizes
SELECT * FROM stored_summaries
UNION ALL
SELECT unnest(['orders_clean', 'df_cohort']), count(*), unnest([12, 13]), coalesce(sum(amount), 0)
FROM sales
UNION ALL
SELECT unnest(['retention', 'retention_rate']),
       (SELECT count(*) FROM cohort_sizes),
       count(DISTINCT year_month) + unnest([2, 1]),
       NULL
FROM sales

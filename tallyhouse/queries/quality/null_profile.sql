-- uses: raw_rows
SELECT column_name, row_count - present AS null_count, row_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM raw_rows)
UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))

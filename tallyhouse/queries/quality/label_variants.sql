-- uses: distinct_values
SELECT *, first_value(label) OVER (variants ORDER BY row_count DESC, label) AS preferred_label
FROM distinct_values
WINDOW variants AS (PARTITION BY column_name, lower(nfc_normalize(trim(label, ' '))))
QUALIFY count(*) OVER variants > 1

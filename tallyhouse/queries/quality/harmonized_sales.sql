-- uses: raw_rows, label_variants
SELECT raw_rows.* REPLACE (
    coalesce(c.preferred_label, product_category) AS product_category,
    coalesce(n.preferred_label, product_name) AS product_name,
    coalesce(r.preferred_label, region) AS region,
    coalesce(s.preferred_label, salesperson) AS salesperson
)
FROM raw_rows
LEFT JOIN label_variants AS c ON c.column_name = 'product_category' AND c.label = product_category
LEFT JOIN label_variants AS n ON n.column_name = 'product_name' AND n.label = product_name
LEFT JOIN label_variants AS r ON r.column_name = 'region' AND r.label = region
LEFT JOIN label_variants AS s ON s.column_name = 'salesperson' AND s.label = salesperson

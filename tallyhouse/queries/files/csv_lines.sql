-- Every line of the branch files with its fields and those of its file's header, without quotes.
WITH split AS (
    SELECT *,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
           ) AS fields
    FROM sales_csv
)
SELECT line.*,
       top.fields AS header,
       coalesce(list_has_all(top.fields, [
           'order_id', 'date', 'customer_id', 'product_category', 'product_name',
           'quantity', 'unit_price', 'revenue', 'region', 'salesperson'
       ]), false) AS complete
FROM split AS line LEFT JOIN split AS top ON top.file_name = line.file_name AND top.line_no = 1

-- The raw sales with NaN read as null.
SELECT * REPLACE (
    if(isnan(unit_price), NULL, unit_price) AS unit_price,
    if(isnan(revenue), NULL, revenue) AS revenue
)
FROM sales_raw

-- Each feed record once, with NaN read as null.
SELECT DISTINCT * REPLACE (
    if(isnan(unit_price), NULL, unit_price) AS unit_price,
    if(isnan(revenue), NULL, revenue) AS revenue
)
FROM sales_feed

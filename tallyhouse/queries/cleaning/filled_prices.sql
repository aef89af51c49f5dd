-- uses: category_filled_prices, overall_price
SELECT * REPLACE (coalesce(unit_price, (SELECT price FROM overall_price)) AS unit_price)
FROM category_filled_prices

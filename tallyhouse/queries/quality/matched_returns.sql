-- uses: sales
WITH returns AS (
    SELECT customer_id,
           product_name,
           product_category,
           date AS returned_on,
           sum(-quantity)::BIGINT AS returned_units,
           sum(-amount)::DOUBLE AS refund
    FROM sales
    WHERE quantity < 0
    GROUP BY ALL
)
SELECT returns.*,
       max(date) FILTER (quantity > 0) AS purchased_on,
       returned_on - purchased_on AS days_to_return,
       CASE WHEN purchased_on IS NULL THEN 'no_purchase'
            WHEN sum(quantity) < 0 THEN 'over_returned'
            ELSE 'matched' END AS status
FROM returns JOIN sales USING (customer_id, product_name, product_category)
WHERE date <= returned_on
GROUP BY customer_id, product_name, product_category, returned_on, returned_units, refund

SELECT customer_id,
       printf('C-%05d', row_number() OVER (ORDER BY count(*) DESC, customer_id)) AS stand_in_id
FROM sales_raw
WHERE customer_id IS NOT NULL
GROUP BY customer_id

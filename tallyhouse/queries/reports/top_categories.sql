-- uses: category_performance
SELECT row_number() OVER (ORDER BY total_revenue DESC, product_category) AS position, *
FROM category_performance
QUALIFY position <= 8

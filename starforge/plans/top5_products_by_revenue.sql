-- uses: product_revenue
SELECT product_name, total_revenue FROM product_revenue
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST
LIMIT 5

-- uses: product_revenue
SELECT product_name, total_revenue, rank_products
FROM (
    SELECT *, CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank_products
    FROM product_revenue
) AS r
WHERE rank_products <= 5
ORDER BY rank_products

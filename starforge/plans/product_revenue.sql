-- uses: fact_sales, dim_products
SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales AS f LEFT JOIN dim_products AS p ON f.product_key = p.product_key
GROUP BY p.product_name

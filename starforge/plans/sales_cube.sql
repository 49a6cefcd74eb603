-- uses: fact_sales, dim_customers, dim_products
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, c.country, p.category,
       grouping(year(f.order_date)) = 1 AS all_years, grouping(c.country) = 1 AS all_countries, grouping(p.category) = 1 AS all_categories,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.order_number) AS total_orders, count(DISTINCT f.customer_key) AS total_customers
FROM fact_sales AS f
LEFT JOIN dim_customers AS c ON f.customer_key = c.customer_key
LEFT JOIN dim_products AS p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY CUBE (year(f.order_date), c.country, p.category)

-- uses: fact_sales, dim_products, dim_customers
SELECT 'total_sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'total_quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'avg_price', CAST(sum(price) // nullif(count(price), 0) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'total_no_of_orders', CAST(count(DISTINCT order_number) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'total_no_of_products', CAST(count(product_key) AS BIGINT) FROM dim_products
UNION ALL SELECT 'total_no_of_customers', CAST(count(customer_key) AS BIGINT) FROM dim_customers

-- uses: fact_sales
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2

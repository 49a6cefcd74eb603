-- uses: fact_sales
SELECT strftime(month_start, '%Y-%b') AS order_date,
       total_sales, total_quantity, total_customers, total_orders
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY 1
) AS m
ORDER BY month_start

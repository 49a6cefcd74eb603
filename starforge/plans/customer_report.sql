-- uses: fact_sales, dim_customers
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20'
            WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39'
            WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and above' END AS age_group,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular'
            ELSE 'NEW' END AS customer_segment,
       last_order_date, total_orders, total_sales, total_quantity, total_products, lifespan,
       CAST(date_diff('month', last_order_date, DATE '2026-01-01') AS INTEGER) AS recency,
       CAST(CASE WHEN total_sales = 0 OR total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT)
           AS avg_order_value,
       CAST(CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS BIGINT) AS avg_monthly_spend
FROM (
    SELECT f.customer_key,
           c.customer_number,
           concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer_name,
           CAST(2026 - year(c.birthdate) AS INTEGER) AS age,
           max(f.order_date) AS last_order_date,
           CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders,
           CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
           CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
           CAST(count(DISTINCT f.product_key) AS BIGINT) AS total_products,
           CAST(date_diff('month', min(f.order_date), max(f.order_date)) AS INTEGER) AS lifespan
    FROM fact_sales AS f LEFT JOIN dim_customers AS c ON f.customer_key = c.customer_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
) AS a

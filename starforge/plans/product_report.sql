-- uses: fact_sales, dim_products
SELECT product_key, product_number, category, product_name, subcategory, cost,
       total_orders, total_sales,
       CAST(round(CAST(unit_price AS DECIMAL(38, 10)), 1) AS DOUBLE) AS avg_selling_price,
       total_quantity, total_customers, last_order_date, lifespan,
       CAST(date_diff('month', last_order_date, DATE '2026-01-01') AS INTEGER) AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performer'
            WHEN total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT) AS avg_order_revenue,
       CAST(CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS BIGINT) AS avg_monthly_revenue
FROM (
    SELECT f.product_key, p.product_number, p.category, p.product_name, p.subcategory, p.cost,
           CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders,
           CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
           avg(CASE WHEN f.sales_amount IS NOT NULL AND f.quantity IS NOT NULL AND f.quantity <> 0
                    THEN CAST(f.sales_amount AS DOUBLE) / f.quantity END) AS unit_price,
           CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
           CAST(count(DISTINCT f.customer_key) AS BIGINT) AS total_customers,
           max(f.order_date) AS last_order_date,
           CAST(date_diff('month', min(f.order_date), max(f.order_date)) AS INTEGER) AS lifespan
    FROM fact_sales AS f LEFT JOIN dim_products AS p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6
) AS a

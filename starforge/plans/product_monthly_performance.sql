-- uses: fact_sales, dim_products
SELECT order_month, product_name, current_sales, current_orders, avg_sales,
       current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg'
            WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       prev_sales,
       current_sales - prev_sales AS diff_prev,
       CASE WHEN current_sales - prev_sales > 0 THEN 'Increase'
            WHEN current_sales - prev_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS prev_change
FROM (
    SELECT *,
           CAST(sum(current_sales) OVER (PARTITION BY product_name)
                // count(current_sales) OVER (PARTITION BY product_name) AS BIGINT) AS avg_sales,
           lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_month) AS prev_sales
    FROM (
        SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
               p.product_name,
               CAST(sum(f.sales_amount) AS BIGINT) AS current_sales,
               CAST(count(DISTINCT f.order_number) AS BIGINT) AS current_orders
        FROM fact_sales AS f
        LEFT JOIN dim_products AS p ON f.product_key = p.product_key
        WHERE f.order_date IS NOT NULL
        GROUP BY 1, 2
    ) AS per_period
) AS w
ORDER BY product_name NULLS FIRST, order_month

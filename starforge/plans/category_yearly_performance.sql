-- uses: fact_sales, dim_products
SELECT order_year, category, current_year_sales, current_year_orders, avg_sale_price,
       current_year_sales - avg_sale_price AS diff_avg_price,
       CASE WHEN current_year_sales - avg_sale_price > 0 THEN 'Above Avg'
            WHEN current_year_sales - avg_sale_price < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       prev_yr_sales,
       current_year_sales - prev_yr_sales AS diff_prev_yr_price,
       CASE WHEN current_year_sales - prev_yr_sales > 0 THEN 'Increase'
            WHEN current_year_sales - prev_yr_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS prev_yr_change
FROM (
    SELECT *,
           CAST(sum(current_year_sales) OVER (PARTITION BY category)
                // count(current_year_sales) OVER (PARTITION BY category) AS BIGINT) AS avg_sale_price,
           lag(current_year_sales) OVER (PARTITION BY category ORDER BY order_year) AS prev_yr_sales
    FROM (
        SELECT CAST(year(f.order_date) AS INTEGER) AS order_year,
               p.category,
               CAST(sum(f.sales_amount) AS BIGINT) AS current_year_sales,
               CAST(count(DISTINCT f.order_number) AS BIGINT) AS current_year_orders
        FROM fact_sales AS f
        LEFT JOIN dim_products AS p ON f.product_key = p.product_key
        WHERE f.order_date IS NOT NULL
        GROUP BY 1, 2
    ) AS per_period
) AS w
ORDER BY category NULLS FIRST, order_year

-- uses: sales_product_as_of
SELECT order_year, category, total_sales, total_cost, total_sales - total_cost AS gross_margin
FROM (
    SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year,
           category,
           CAST(sum(sls_sales) AS BIGINT) AS total_sales,
           CAST(sum(CAST(sls_quantity AS BIGINT) * CAST(cost AS BIGINT)) AS BIGINT) AS total_cost
    FROM sales_product_as_of
    WHERE sls_order_dt IS NOT NULL
    GROUP BY 1, 2
) AS per_year
ORDER BY order_year, category NULLS FIRST

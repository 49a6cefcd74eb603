-- uses: fact_sales, dim_products
SELECT category, sales_amount, overall_sales,
       CASE WHEN overall_sales = 0 THEN NULL
            ELSE sign(sales_amount) * sign(overall_sales)
                 * ((abs(sales_amount::HUGEINT) * 20000 + abs(overall_sales)) // (2 * abs(overall_sales))) / 100::DOUBLE END
           AS percentage_of_total
FROM (
    SELECT category, sales_amount, CAST(sum(sales_amount) OVER () AS BIGINT) AS overall_sales
    FROM (
        SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount
        FROM fact_sales AS f
        LEFT JOIN dim_products AS p ON f.product_key = p.product_key
        WHERE f.order_date IS NOT NULL
        GROUP BY 1
    ) AS c
) AS t
ORDER BY percentage_of_total DESC NULLS LAST

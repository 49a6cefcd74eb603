-- uses: clean_sales_lines, fact_sales, dim_customers
SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
       coalesce(source_lines, 0) AS source_lines, coalesce(star_lines, 0) AS star_lines, source_sales, star_sales
FROM (
    SELECT CASE WHEN sls_cust_id IN (SELECT customer_id FROM dim_customers) THEN sls_cust_id END AS customer_id,
           count(*) AS source_lines, CAST(sum(sls_sales) AS BIGINT) AS source_sales
    FROM clean_sales_lines GROUP BY 1
) AS s
FULL JOIN (
    SELECT c.customer_id, count(*) AS star_lines, CAST(sum(f.sales_amount) AS BIGINT) AS star_sales
    FROM fact_sales AS f LEFT JOIN dim_customers AS c ON f.customer_key = c.customer_key GROUP BY 1
) AS t ON s.customer_id IS NOT DISTINCT FROM t.customer_id
WHERE coalesce(source_lines, 0) <> coalesce(star_lines, 0) OR source_sales IS DISTINCT FROM star_sales

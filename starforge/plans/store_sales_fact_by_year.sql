-- uses: fact_sales
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS row_count, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales GROUP BY 1

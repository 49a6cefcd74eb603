-- uses: fact_sales
SELECT order_month,
       total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS running_total_sales,
       CAST(sum(yearly_mean) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            // nullif(count(yearly_mean) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
            AS BIGINT) AS moving_average_sales
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales,
           CAST(sum(sales_amount) AS BIGINT) // nullif(count(sales_amount), 0) AS yearly_mean
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY 1
) AS y
ORDER BY order_month

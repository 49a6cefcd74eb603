-- uses: fact_sales, dim_customers
SELECT concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales AS f LEFT JOIN dim_customers AS c ON f.customer_key = c.customer_key
GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST

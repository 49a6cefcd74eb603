-- uses: fact_sales, dim_customers
SELECT customer_key, customer_name, total_orders, rank_orders
FROM (
    SELECT f.customer_key,
           concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer_name,
           CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders,
           CAST(dense_rank() OVER (ORDER BY count(DISTINCT f.order_number) ASC) AS INTEGER) AS rank_orders
    FROM fact_sales AS f LEFT JOIN dim_customers AS c ON f.customer_key = c.customer_key
    GROUP BY f.customer_key, 2
) AS r
WHERE rank_orders <= 3
ORDER BY rank_orders

-- uses: fact_sales
SELECT customer_segment, CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers
FROM (
    SELECT customer_key,
           CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
                WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular'
                ELSE 'NEW' END AS customer_segment
    FROM (
        SELECT customer_key,
               sum(sales_amount) AS spending,
               date_diff('month', min(order_date), max(order_date)) AS lifespan
        FROM fact_sales
        GROUP BY customer_key
    ) AS per_customer
) AS s
GROUP BY 1
ORDER BY total_customers DESC

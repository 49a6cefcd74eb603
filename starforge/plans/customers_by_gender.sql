-- uses: dim_customers
SELECT gender, CAST(count(customer_key) AS BIGINT) AS total_customers
FROM dim_customers GROUP BY gender ORDER BY total_customers DESC

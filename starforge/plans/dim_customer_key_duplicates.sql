-- uses: dim_customers
SELECT customer_key, CAST(count(*) AS BIGINT) AS duplicate_count
FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1

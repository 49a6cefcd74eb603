-- uses: fact_sales
SELECT CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers FROM fact_sales

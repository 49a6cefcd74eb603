-- uses: dim_products
SELECT category, CAST(count(*) AS BIGINT) AS total_products
FROM dim_products GROUP BY category ORDER BY total_products DESC

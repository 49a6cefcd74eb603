-- uses: dim_products
SELECT product_key, CAST(count(*) AS BIGINT) AS duplicate_count
FROM dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1

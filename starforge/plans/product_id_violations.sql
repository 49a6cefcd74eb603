-- uses: clean_products
SELECT prd_id, CAST(count(*) AS BIGINT) AS occurrences
FROM clean_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL

-- uses: clean_customers
SELECT cst_id, CAST(count(*) AS BIGINT) AS occurrences
FROM clean_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL

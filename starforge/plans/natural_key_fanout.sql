-- uses: clean_demographics, clean_locations, clean_products
SELECT 'demographics' AS source, rtrim(cid, ' ') AS natural_key, CAST(count(*) AS BIGINT) AS row_count
FROM clean_demographics WHERE cid IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'locations', rtrim(cid, ' '), CAST(count(*) AS BIGINT)
FROM clean_locations WHERE cid IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'products', rtrim(prd_key, ' '), CAST(count(*) AS BIGINT)
FROM clean_products WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL GROUP BY 2 HAVING count(*) >= 2

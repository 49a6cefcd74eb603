-- uses: clean_sales
SELECT DISTINCT sls_sales, sls_quantity, sls_price
FROM clean_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR sls_sales <> sls_quantity * sls_price
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST

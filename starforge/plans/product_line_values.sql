-- uses: clean_products
SELECT DISTINCT prd_line FROM clean_products ORDER BY 1 NULLS FIRST

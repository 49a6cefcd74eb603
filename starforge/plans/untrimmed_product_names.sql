-- uses: clean_products
SELECT prd_nm FROM clean_products WHERE prd_nm <> trim(prd_nm, ' ')

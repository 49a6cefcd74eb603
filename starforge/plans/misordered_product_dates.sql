-- uses: clean_products
SELECT * FROM clean_products WHERE prd_end_dt < prd_start_dt

-- uses: clean_customers
SELECT cst_key FROM clean_customers WHERE cst_key <> trim(cst_key, ' ')

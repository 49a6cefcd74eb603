-- uses: clean_customers
SELECT DISTINCT cst_marital_status FROM clean_customers ORDER BY 1 NULLS FIRST

-- uses: clean_sales_lines
SELECT *, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date FROM clean_sales_lines

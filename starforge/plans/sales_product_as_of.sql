-- uses: clean_sales_lines, product_history
SELECT s.*, h.version_key, h.cost, h.category
FROM clean_sales_lines AS s
LEFT JOIN product_history AS h
  ON rtrim(s.sls_prd_key, ' ') = rtrim(h.product_number, ' ')
 AND h.start_date <= s.sls_order_dt
 AND (h.end_date IS NULL OR s.sls_order_dt <= h.end_date)

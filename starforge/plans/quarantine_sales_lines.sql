-- uses: clean_sales_lines, dim_products, dim_customers
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, reasons
FROM (
    SELECT r.*,
           list_concat(
               CASE WHEN c.sls_order_dt IS NULL THEN ['bad_order_date'] ELSE []::VARCHAR[] END,
               CASE WHEN c.sls_ship_dt IS NULL THEN ['bad_ship_date'] ELSE []::VARCHAR[] END,
               CASE WHEN c.sls_due_dt IS NULL THEN ['bad_due_date'] ELSE []::VARCHAR[] END,
               CASE WHEN coalesce(c.sls_order_dt > c.sls_ship_dt, false) OR coalesce(c.sls_order_dt > c.sls_due_dt, false)
                    THEN ['order_after_ship_or_due'] ELSE []::VARCHAR[] END,
               CASE WHEN coalesce(c.sls_sales IS NULL OR c.sls_quantity IS NULL OR c.sls_price IS NULL
                                  OR c.sls_sales <= 0 OR c.sls_quantity <= 0 OR c.sls_price <= 0
                                  OR c.sls_sales <> c.sls_quantity * c.sls_price, false)
                    THEN ['inconsistent_measures'] ELSE []::VARCHAR[] END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM dim_products AS p
                                     WHERE rtrim(p.product_number, ' ') = rtrim(r.sls_prd_key, ' '))
                    THEN ['unknown_product'] ELSE []::VARCHAR[] END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM dim_customers AS d WHERE d.customer_id = r.sls_cust_id)
                    THEN ['unknown_customer'] ELSE []::VARCHAR[] END
           ) AS reasons
    FROM (SELECT *, row_number() OVER () AS line_id FROM crm_sales_details) AS r
    JOIN (SELECT *, row_number() OVER () AS line_id FROM clean_sales_lines) AS c USING (line_id)
) AS t
WHERE len(reasons) > 0

-- uses: clean_sales_lines, dim_products, dim_customers
SELECT s.sls_ord_num AS order_number,
       p.product_key,
       c.customer_key,
       s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date,
       s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity,
       s.sls_price AS price
FROM clean_sales_lines AS s
LEFT JOIN dim_products AS p ON rtrim(s.sls_prd_key, ' ') = rtrim(p.product_number, ' ')
LEFT JOIN dim_customers AS c ON s.sls_cust_id = c.customer_id

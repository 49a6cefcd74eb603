SELECT *
FROM (
    SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key ORDER BY change_id DESC) AS pick
    FROM (
        SELECT change_id, upper(trim(op, ' ')) AS op, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt,
               sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
        FROM (SELECT DISTINCT * FROM crm_sales_changes) AS copies_removed
    ) AS d
    WHERE op IN ('I', 'U', 'D')
) AS ranked
WHERE pick = 1

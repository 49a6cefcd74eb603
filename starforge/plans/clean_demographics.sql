SELECT CASE WHEN starts_with(upper(cid), 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2026-01-01' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            ELSE 'n/a' END AS gen,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12

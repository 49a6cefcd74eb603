SELECT CAST(prd_id AS BIGINT) AS prd_id,
       replace(substring(raw_key, 1, 5), '-', '_') AS cat_id,
       substring(raw_key, 7) AS prd_key,
       prd_nm,
       CAST(coalesce(prd_cost, 0) AS DECIMAL(18, 0)) AS prd_cost,
       CASE upper(trim(prd_line, ' '))
           WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring'
           ELSE 'n/a' END AS prd_line,
       start_day AS prd_start_dt,
       CAST(lead(start_day) OVER (PARTITION BY raw_key ORDER BY prd_start_dt, prd_id) - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM (SELECT *, prd_key AS raw_key, CAST(prd_start_dt AS DATE) AS start_day FROM crm_prd_info) AS p

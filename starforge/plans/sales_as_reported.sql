-- uses: clean_sales_lines
WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-02-01', INTERVAL 1 MONTH)) AS DATE) AS known_on
), latest AS (
    SELECT * FROM (SELECT DISTINCT * REPLACE (upper(trim(op, ' ')) AS op) FROM crm_sales_changes) AS c
    JOIN days ON c.change_ts < known_on
    WHERE op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY known_on, sls_ord_num, sls_prd_key ORDER BY change_id DESC) = 1
), lines AS (
    SELECT known_on, sls_order_dt, sls_sales
    FROM clean_sales_lines AS b CROSS JOIN days
    WHERE NOT EXISTS (
        SELECT 1 FROM latest AS l
        WHERE l.known_on = days.known_on AND l.sls_ord_num IS NOT DISTINCT FROM b.sls_ord_num
          AND l.sls_prd_key IS NOT DISTINCT FROM b.sls_prd_key)
    UNION ALL
    SELECT known_on,
           CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END,
           CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
                THEN sls_quantity * abs(sls_price) ELSE sls_sales END
    FROM latest WHERE op IN ('I', 'U')
), totals AS (
    SELECT known_on, CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS order_lines, CAST(sum(sls_sales) AS BIGINT) AS total_sales
    FROM lines WHERE sls_order_dt IS NOT NULL GROUP BY ALL
)
SELECT t.*, CASE WHEN t.known_on > DATE '2025-07-01' THEN coalesce(t.total_sales, 0) - coalesce(p.total_sales, 0) END AS restated_by
FROM totals AS t
LEFT JOIN totals AS p ON p.order_month = t.order_month AND p.known_on = t.known_on - INTERVAL 1 MONTH

-- uses: clean_sales_lines
WITH active AS (
    SELECT DISTINCT sls_cust_id AS c, year(sls_order_dt) * 12 + month(sls_order_dt) - 1 AS m
    FROM clean_sales_lines
    WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info)
), calendar AS (
    SELECT unnest(generate_series(min(m), max(m))) AS month FROM active
), standing AS (
    SELECT month, c,
           bool_or(m = month) AS now,
           bool_or(m BETWEEN month - 11 AND month) AS within_year,
           bool_or(m BETWEEN month - 12 AND month - 1) AS year_before,
           bool_or(m < month) AS earlier,
           bool_or(m = month - 12) AS year_ago
    FROM calendar JOIN active ON m <= month
    GROUP BY ALL
)
SELECT make_date(month // 12, month % 12 + 1, 1) AS order_month,
       count(*) FILTER (within_year) AS active_customers,
       count(*) FILTER (now AND NOT earlier) AS new_customers,
       count(*) FILTER (now AND earlier AND NOT year_before) AS returned_customers,
       count(*) FILTER (year_ago AND NOT within_year) AS lapsed_customers
FROM calendar LEFT JOIN standing USING (month)
GROUP BY month

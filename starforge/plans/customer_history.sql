SELECT CAST(cst_id AS BIGINT) AS cst_id,
       CAST(version AS INTEGER) AS version,
       cst_key, first_name, last_name, marital_status, gender,
       valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY cst_id ORDER BY version) - INTERVAL 1 DAY AS DATE) AS valid_to,
       lead(valid_from) OVER (PARTITION BY cst_id ORDER BY version) IS NULL AS is_current
FROM (
    SELECT cst_id, version, min(cst_create_date) AS valid_from,
           min(cst_key) AS cst_key, min(first_name) AS first_name, min(last_name) AS last_name,
           min(marital_status) AS marital_status, min(gender) AS gender
    FROM (
        SELECT *, sum(starts) OVER (PARTITION BY cst_id ORDER BY cst_create_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
        FROM (
            SELECT *,
                   CASE WHEN row_number() OVER w = 1 THEN 1
                        WHEN cst_key IS DISTINCT FROM lag(cst_key) OVER w
                          OR first_name IS DISTINCT FROM lag(first_name) OVER w
                          OR last_name IS DISTINCT FROM lag(last_name) OVER w
                          OR marital_status IS DISTINCT FROM lag(marital_status) OVER w
                          OR gender IS DISTINCT FROM lag(gender) OVER w THEN 1
                        ELSE 0 END AS starts
            FROM (
                SELECT cst_id, cst_create_date, cst_key,
                       trim(cst_firstname, ' ') AS first_name,
                       trim(cst_lastname, ' ') AS last_name,
                       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
                            ELSE 'n/a' END AS marital_status,
                       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
                            ELSE 'n/a' END AS gender
                FROM (
                    SELECT *,
                           row_number() OVER (
                               PARTITION BY cst_id, cst_create_date
                               ORDER BY cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                                        cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST,
                                        cst_gndr ASC NULLS FIRST) AS pick
                    FROM crm_cust_info
                    WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
                ) AS r
                WHERE pick = 1
            ) AS snapshots
            WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date)
        ) AS flagged
    ) AS numbered
    GROUP BY cst_id, version
) AS versions

-- uses: clean_customers, clean_demographics, clean_locations
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, birthdate NULLS FIRST,
                                        gender NULLS FIRST, country NULLS FIRST) AS BIGINT) AS customer_key,
       *
FROM (
    SELECT c.cst_id AS customer_id,
           c.cst_key AS customer_number,
           c.cst_firstname AS first_name,
           c.cst_lastname AS last_name,
           l.cntry AS country,
           c.cst_marital_status AS marital_status,
           coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender,
           d.bdate AS birthdate,
           c.cst_create_date AS create_date
    FROM clean_customers AS c
    LEFT JOIN clean_demographics AS d ON rtrim(c.cst_key, ' ') = rtrim(d.cid, ' ')
    LEFT JOIN clean_locations AS l ON rtrim(c.cst_key, ' ') = rtrim(l.cid, ' ')
) AS joined

-- uses: dim_customers, dim_products, fact_sales
SELECT 'gold' AS layer, 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'ok' AS status FROM dim_customers
UNION ALL SELECT 'gold' AS layer, 'dim_products' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'ok' AS status FROM dim_products
UNION ALL SELECT 'gold' AS layer, 'fact_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'ok' AS status FROM fact_sales

-- uses: fact_sales
SELECT 'order_number' AS column_name, 1 AS ordinal_position, 'string' AS data_type, CAST(count(*) - count(order_number) AS BIGINT) AS null_count, CAST(count(DISTINCT order_number) AS BIGINT) AS distinct_count FROM fact_sales
UNION ALL SELECT 'product_key' AS column_name, 2 AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(product_key) AS BIGINT) AS null_count, CAST(count(DISTINCT product_key) AS BIGINT) AS distinct_count FROM fact_sales
UNION ALL SELECT 'customer_key' AS column_name, 3 AS ordinal_position, 'bigint' AS data_type, CAST(count(*) - count(customer_key) AS BIGINT) AS null_count, CAST(count(DISTINCT customer_key) AS BIGINT) AS distinct_count FROM fact_sales
UNION ALL SELECT 'order_date' AS column_name, 4 AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(order_date) AS BIGINT) AS null_count, CAST(count(DISTINCT order_date) AS BIGINT) AS distinct_count FROM fact_sales
UNION ALL SELECT 'shipping_date' AS column_name, 5 AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(shipping_date) AS BIGINT) AS null_count, CAST(count(DISTINCT shipping_date) AS BIGINT) AS distinct_count FROM fact_sales
UNION ALL SELECT 'due_date' AS column_name, 6 AS ordinal_position, 'date' AS data_type, CAST(count(*) - count(due_date) AS BIGINT) AS null_count, CAST(count(DISTINCT due_date) AS BIGINT) AS distinct_count FROM fact_sales
UNION ALL SELECT 'sales_amount' AS column_name, 7 AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(sales_amount) AS BIGINT) AS null_count, CAST(count(DISTINCT sales_amount) AS BIGINT) AS distinct_count FROM fact_sales
UNION ALL SELECT 'quantity' AS column_name, 8 AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(quantity) AS BIGINT) AS null_count, CAST(count(DISTINCT quantity) AS BIGINT) AS distinct_count FROM fact_sales
UNION ALL SELECT 'price' AS column_name, 9 AS ordinal_position, 'int' AS data_type, CAST(count(*) - count(price) AS BIGINT) AS null_count, CAST(count(DISTINCT price) AS BIGINT) AS distinct_count FROM fact_sales

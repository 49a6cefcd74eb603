-- uses: fact_sales
SELECT cohort_month, months_since_first, active_customers, cohort_customers,
       sign(CAST(active_customers AS DOUBLE) / cohort_customers)
           * floor(abs(CAST(active_customers AS DOUBLE) / cohort_customers) * 10000 + 0.5) / 10000 AS retention_rate
FROM (
    SELECT cohort_month, months_since_first, active_customers,
           max(CASE WHEN months_since_first = 0 THEN active_customers END) OVER (PARTITION BY cohort_month)
               AS cohort_customers
    FROM (
        SELECT cohort_month,
               CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since_first,
               CAST(count(*) AS BIGINT) AS active_customers
        FROM (
            SELECT customer_key, order_month, min(order_month) OVER (PARTITION BY customer_key) AS cohort_month
            FROM (
                SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month
                FROM fact_sales
                WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
            ) AS active
        ) AS aged
        GROUP BY 1, 2
    ) AS counts
) AS sized
ORDER BY cohort_month, months_since_first

-- uses: dim_products
SELECT CASE WHEN cost < 100 THEN 'Below 100'
            WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost BETWEEN 501 AND 1000 THEN '500-1000'
            WHEN cost > 1000 THEN 'Above 1000'
            ELSE 'Above 1000' END AS cost_range,
       CAST(count(*) AS BIGINT) AS total_products
FROM dim_products
GROUP BY 1
ORDER BY total_products DESC

-- uses: fact_sales, dim_products
WITH baskets AS MATERIALIZED (
    SELECT DISTINCT f.order_number, rtrim(p.product_number, ' ') AS product
    FROM fact_sales AS f JOIN dim_products AS p ON f.product_key = p.product_key
    WHERE f.order_number IS NOT NULL AND p.product_number IS NOT NULL
), each_product AS (SELECT product, count(*) AS orders FROM baskets GROUP BY 1)
SELECT t.product_a, t.product_b, t.orders_together, a.orders AS orders_a, b.orders AS orders_b,
       t.orders_together::DOUBLE * (SELECT count(DISTINCT order_number) FROM baskets) / (a.orders::DOUBLE * b.orders) AS lift
FROM (
    SELECT x.product AS product_a, y.product AS product_b, count(*) AS orders_together
    FROM baskets AS x JOIN baskets AS y ON x.order_number = y.order_number AND x.product < y.product
    GROUP BY 1, 2
) AS t
JOIN each_product AS a ON a.product = t.product_a
JOIN each_product AS b ON b.product = t.product_b

-- uses: fact_sales, dim_products, dim_customers
SELECT *
FROM (
    SELECT f.*,
           f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)
               AS missing_product,
           f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)
               AS missing_customer
    FROM fact_sales AS f
) AS flagged
WHERE missing_product OR missing_customer

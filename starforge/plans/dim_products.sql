-- uses: product_versions
SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
                                        product_id NULLS FIRST) AS BIGINT) AS product_key,
       product_id, product_number, product_name, category_id, category, subcategory, cost,
       product_line, start_date, maintenance
FROM product_versions
WHERE end_date IS NULL

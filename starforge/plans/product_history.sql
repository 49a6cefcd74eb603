-- uses: product_versions
SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
                                        product_id NULLS FIRST) AS BIGINT) AS version_key,
       product_id, product_number, product_name, category_id, category, subcategory, cost,
       product_line, start_date, end_date, maintenance, end_date IS NULL AS is_current
FROM product_versions

-- uses: clean_products, clean_categories
SELECT p.prd_id AS product_id,
       p.prd_key AS product_number,
       p.prd_nm AS product_name,
       p.cat_id AS category_id,
       c.cat AS category,
       c.subcat AS subcategory,
       CAST(p.prd_cost AS INTEGER) AS cost,
       p.prd_line AS product_line,
       p.prd_start_dt AS start_date,
       p.prd_end_dt AS end_date,
       c.maintenance
FROM clean_products AS p
LEFT JOIN clean_categories AS c ON rtrim(p.cat_id, ' ') = rtrim(c.id, ' ')

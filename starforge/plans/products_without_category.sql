-- uses: clean_products, clean_categories
SELECT prd_id, cat_id, prd_key
FROM clean_products AS p
WHERE prd_end_dt IS NULL
  AND NOT EXISTS (SELECT 1 FROM clean_categories AS c WHERE rtrim(c.id, ' ') = rtrim(p.cat_id, ' '))

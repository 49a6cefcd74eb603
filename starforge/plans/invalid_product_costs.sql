-- uses: clean_products
SELECT prd_cost FROM clean_products WHERE prd_cost < 0 OR prd_cost IS NULL

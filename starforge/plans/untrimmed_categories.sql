-- uses: clean_categories
SELECT * FROM clean_categories
WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ')

-- uses: clean_categories
SELECT DISTINCT maintenance FROM clean_categories ORDER BY 1 NULLS FIRST

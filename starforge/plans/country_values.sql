-- uses: clean_locations
SELECT DISTINCT cntry FROM clean_locations ORDER BY 1 NULLS FIRST

-- uses: clean_demographics
SELECT DISTINCT gen FROM clean_demographics ORDER BY 1 NULLS FIRST

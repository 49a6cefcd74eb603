-- uses: clean_demographics
SELECT DISTINCT bdate FROM clean_demographics
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01'
ORDER BY 1

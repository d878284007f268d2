WITH n AS (SELECT regexp_replace(lower(trim(company_name)), '\s+', ' ', 'g') AS norm_name, company_name FROM placements)
SELECT norm_name, list_sort(list(DISTINCT company_name)) AS spellings, CAST(COUNT(*) AS BIGINT) AS offers
FROM n GROUP BY norm_name HAVING COUNT(DISTINCT company_name) > 1 ORDER BY norm_name

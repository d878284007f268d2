WITH ph AS (SELECT company_name, COUNT(*) AS cnt FROM placements WHERE upper(trim(company_name)) IN ('NA','N/A','N.A','N.A.','NA.','NONE','NIL','-','--') GROUP BY company_name)
SELECT company_name, CAST(cnt AS BIGINT) AS cnt FROM (
  SELECT company_name, cnt, 0 AS t FROM ph
  UNION ALL SELECT NULL, SUM(cnt), 1 FROM ph HAVING COUNT(*) > 0)
ORDER BY t, cnt DESC, company_name

WITH o AS (SELECT lower(trim(p.company_name)) AS company, s.passout_year, p.roll_no, p.ctc_lpa
  FROM placements p JOIN students s ON s.roll_no = p.roll_no WHERE NOT (upper(trim(p.company_name)) IN ('NA','N/A','N.A','N.A.','NA.','NONE','NIL','-','--')))
SELECT company, MIN(passout_year) AS first_year, MAX(passout_year) AS last_year,
  CAST(COUNT(DISTINCT passout_year) AS BIGINT) AS years_active, CAST(COUNT(*) AS BIGINT) AS offers,
  CAST(COUNT(DISTINCT roll_no) AS BIGINT) AS students, CAST(MAX(ctc_lpa) AS DECIMAL(6,2)) AS max_ctc
FROM o GROUP BY company ORDER BY years_active DESC, offers DESC, company

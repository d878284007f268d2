SELECT s.passout_year, s.branch, CAST(COUNT(*) AS BIGINT) AS offers,
  CAST(COUNT(DISTINCT p.roll_no) AS BIGINT) AS placed_students,
  CAST(MIN(p.ctc_lpa) AS DECIMAL(6,2)) AS min_ctc,
  CAST(ROUND(CAST(quantile_cont(CAST(p.ctc_lpa AS DOUBLE), 0.5) AS DECIMAL(9,3)), 2) AS DECIMAL(10,2)) AS median_ctc,
  CAST(MAX(p.ctc_lpa) AS DECIMAL(6,2)) AS max_ctc
FROM placements p JOIN students s ON s.roll_no = p.roll_no
WHERE NOT (upper(trim(p.company_name)) IN ('NA','N/A','N.A','N.A.','NA.','NONE','NIL','-','--'))
GROUP BY 1, 2 ORDER BY 1, 2

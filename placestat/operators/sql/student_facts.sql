WITH p AS (SELECT roll_no, COUNT(*) AS offers,
    COUNT(*) FILTER (WHERE source IN ('On-Campus','Off-Campus','Pool')) AS campus_offers,
    COUNT(*) FILTER (WHERE offer_type = 'IT') AS it_offers,
    COUNT(*) FILTER (WHERE offer_type = 'Non-IT') AS non_it_offers,
    COUNT(*) FILTER (WHERE upper(trim(company_name)) IN ('NA','N/A','N.A','N.A.','NA.','NONE','NIL','-','--')) AS placeholder_offers,
    COUNT(ctc_lpa) AS ctc_count, SUM(ctc_lpa) AS ctc_sum, MIN(ctc_lpa) AS ctc_min, MAX(ctc_lpa) AS ctc_max
  FROM placements GROUP BY roll_no),
f AS (SELECT roll_no, COUNT(*) AS n FROM fmml_participation GROUP BY roll_no),
k AS (SELECT roll_no, COUNT(*) AS n FROM khub_participation GROUP BY roll_no)
SELECT s.roll_no, s.passout_year, s.college, s.branch,
  CAST(COALESCE(p.offers, 0) AS BIGINT) AS offers, CAST(COALESCE(p.campus_offers, 0) AS BIGINT) AS campus_offers,
  CAST(COALESCE(p.it_offers, 0) AS BIGINT) AS it_offers, CAST(COALESCE(p.non_it_offers, 0) AS BIGINT) AS non_it_offers,
  CAST(COALESCE(p.placeholder_offers, 0) AS BIGINT) AS placeholder_offers,
  CAST(COALESCE(p.ctc_count, 0) AS BIGINT) AS ctc_count, CAST(p.ctc_sum AS DECIMAL(16,2)) AS ctc_sum,
  CAST(p.ctc_min AS DECIMAL(6,2)) AS ctc_min, CAST(p.ctc_max AS DECIMAL(6,2)) AS ctc_max,
  CAST(COALESCE(f.n, 0) AS BIGINT) AS fmml_rows, CAST(COALESCE(k.n, 0) AS BIGINT) AS khub_rows
FROM students s LEFT JOIN p ON p.roll_no = s.roll_no LEFT JOIN f ON f.roll_no = s.roll_no
LEFT JOIN k ON k.roll_no = s.roll_no

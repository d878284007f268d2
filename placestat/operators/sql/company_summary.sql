WITH fr AS (SELECT roll_no, COUNT(*) AS n FROM fmml_participation GROUP BY roll_no),
kr AS (SELECT roll_no, COUNT(*) AS n FROM khub_participation GROUP BY roll_no),
p AS (SELECT p.*, COALESCE(fr.n, 0) AS fn, COALESCE(kr.n, 0) AS kn
      FROM placements p LEFT JOIN fr ON fr.roll_no = p.roll_no LEFT JOIN kr ON kr.roll_no = p.roll_no
      WHERE TRUE)
SELECT company_name, offer_type, CAST(SUM(GREATEST(1, fn) * GREATEST(1, kn)) AS BIGINT) AS total_offers,
  CAST(COUNT(DISTINCT roll_no) AS BIGINT) AS unique_students,
  CAST(MAX(ctc_lpa) AS DECIMAL(6,2)) AS max_ctc,
  CAST(COUNT(DISTINCT CASE WHEN fn > 0 THEN roll_no END) AS BIGINT) AS fmml_students,
  CAST(COUNT(DISTINCT CASE WHEN kn > 0 THEN roll_no END) AS BIGINT) AS khub_students
FROM p GROUP BY company_name, offer_type
ORDER BY total_offers DESC, company_name ASC NULLS LAST, offer_type ASC NULLS LAST LIMIT 30

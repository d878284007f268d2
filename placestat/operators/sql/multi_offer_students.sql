WITH r AS (SELECT roll_no, company_name, ctc_lpa,
   COUNT(*) OVER (PARTITION BY roll_no) AS offers,
   ROW_NUMBER() OVER (PARTITION BY roll_no ORDER BY ctc_lpa DESC NULLS LAST, placement_id) AS rn
 FROM placements)
SELECT r.roll_no, s.name, s.passout_year, CAST(r.offers AS BIGINT) AS offers,
  CASE WHEN r.ctc_lpa IS NULL THEN NULL ELSE r.company_name END AS best_company,
  CAST(r.ctc_lpa AS DECIMAL(6,2)) AS best_ctc
FROM r JOIN students s ON s.roll_no = r.roll_no WHERE r.rn = 1 AND r.offers >= 2 ORDER BY r.roll_no

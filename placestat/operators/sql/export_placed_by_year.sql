SELECT s.roll_no, s.name, s.college, s.branch, s.passout_year, s.gender, p.company_name, p.role, p.offer_type,
  p.ctc_lpa, p.source,
  CASE WHEN EXISTS (SELECT 1 FROM fmml_participation f WHERE f.roll_no = p.roll_no) THEN 'Yes' ELSE 'No' END AS fmml,
  CASE WHEN EXISTS (SELECT 1 FROM khub_participation k WHERE k.roll_no = p.roll_no) THEN 'Yes' ELSE 'No' END AS khub
FROM placements p JOIN students s ON s.roll_no = p.roll_no
ORDER BY s.passout_year, p.ctc_lpa DESC NULLS LAST, s.name

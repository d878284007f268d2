SELECT
  (SELECT CAST(COALESCE(SUM(total_students), 0) AS BIGINT) FROM yearly_intake) AS total_intake,
  (SELECT CAST(COUNT(DISTINCT roll_no) AS BIGINT) FROM placements WHERE source IS NOT NULL AND source <> 'KHUB') AS non_khub_placed,
  (SELECT CAST(COUNT(DISTINCT roll_no) AS BIGINT) FROM placements WHERE source = 'KHUB') AS khub_offer_students,
  (SELECT CAST(COUNT(DISTINCT roll_no) AS BIGINT) FROM fmml_participation) AS fmml_members,
  (SELECT CAST(COUNT(DISTINCT f.roll_no) AS BIGINT) FROM fmml_participation f JOIN placements p ON p.roll_no = f.roll_no) AS fmml_placed,
  (SELECT CAST(COUNT(DISTINCT f.roll_no) AS BIGINT) FROM fmml_participation f JOIN placements p ON p.roll_no = f.roll_no WHERE p.source = 'KHUB') AS fmml_khub_placed,
  (SELECT CAST(COUNT(DISTINCT roll_no) AS BIGINT) FROM placements) AS total_placed

WITH s AS (SELECT roll_no FROM students),
p AS (SELECT * FROM placements WHERE roll_no IN (SELECT roll_no FROM s)),
f AS (SELECT DISTINCT roll_no FROM fmml_participation WHERE roll_no IN (SELECT roll_no FROM s)),
k AS (SELECT DISTINCT roll_no FROM khub_participation WHERE roll_no IN (SELECT roll_no FROM s)),
a AS (SELECT
  (SELECT CAST(COALESCE(SUM(total_students), 0) AS BIGINT) FROM yearly_intake) AS total_students,
  (SELECT COUNT(DISTINCT roll_no) FROM p WHERE source IN ('On-Campus','Off-Campus','Pool')) AS placed_students,
  (SELECT COUNT(DISTINCT roll_no) FROM p) AS total_placed_all,
  (SELECT COUNT(*) FROM p) AS total_offers,
  (SELECT MAX(ctc_lpa) FROM p) AS max_ctc,
  (SELECT COUNT(*) FROM f) AS total_fmml,
  (SELECT COUNT(*) FROM f WHERE roll_no IN (SELECT roll_no FROM p)) AS fmml_placed,
  (SELECT COUNT(*) FROM k) AS total_khub,
  (SELECT COUNT(*) FROM k WHERE roll_no IN (SELECT roll_no FROM p)) AS khub_placed,
  (SELECT MAX(ctc_lpa) FROM p WHERE roll_no IN (SELECT roll_no FROM k)) AS khub_max_ctc,
  (SELECT COUNT(DISTINCT company_name) FROM p) AS companies_visited)
SELECT CAST(total_students AS BIGINT) AS total_students,
  CAST(placed_students AS BIGINT) AS placed_students,
  CAST(total_placed_all AS BIGINT) AS total_placed_all,
  CAST(CASE WHEN total_students = 0 THEN NULL
       ELSE CAST((20000 * placed_students + total_students) // (2 * total_students) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS placement_pct,
  CAST(total_offers AS BIGINT) AS total_offers,
  CAST(max_ctc AS DECIMAL(6,2)) AS max_ctc,
  CAST(total_fmml AS BIGINT) AS total_fmml,
  CAST(fmml_placed AS BIGINT) AS fmml_placed,
  CAST(CASE WHEN total_fmml = 0 THEN NULL
       ELSE CAST((20000 * fmml_placed + total_fmml) // (2 * total_fmml) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS fmml_pct,
  CAST(total_khub AS BIGINT) AS total_khub,
  CAST(khub_placed AS BIGINT) AS khub_placed,
  CAST(khub_max_ctc AS DECIMAL(6,2)) AS khub_max_ctc,
  CAST(companies_visited AS BIGINT) AS companies_visited
FROM a

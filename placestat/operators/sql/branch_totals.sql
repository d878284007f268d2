WITH bs AS (
WITH pl AS (SELECT DISTINCT roll_no FROM placements),
cp AS (SELECT DISTINCT roll_no FROM placements WHERE source IN ('On-Campus','Off-Campus','Pool')),
mx AS (SELECT roll_no, MAX(ctc_lpa) AS m FROM placements GROUP BY roll_no),
fm AS (SELECT DISTINCT roll_no FROM fmml_participation),
kh AS (SELECT DISTINCT roll_no FROM khub_participation),
i AS (SELECT branch, SUM(total_students) AS total_students FROM yearly_intake GROUP BY branch),
s AS (SELECT st.branch,
        COUNT(*) FILTER (WHERE st.roll_no IN (SELECT roll_no FROM cp)) AS placed_students,
        COUNT(*) FILTER (WHERE st.roll_no IN (SELECT roll_no FROM fm) AND st.roll_no IN (SELECT roll_no FROM pl)) AS fmml_placed,
        COUNT(*) FILTER (WHERE st.roll_no IN (SELECT roll_no FROM kh) AND st.roll_no IN (SELECT roll_no FROM pl)) AS khub_students,
        MAX(mx.m) AS max_ctc
      FROM students st LEFT JOIN mx ON mx.roll_no = st.roll_no GROUP BY st.branch),
j AS (SELECT i.branch, CAST(i.total_students AS BIGINT) AS total_students,
        CAST(COALESCE(s.placed_students, 0) AS BIGINT) AS placed_students,
        CAST(COALESCE(s.fmml_placed, 0) AS BIGINT) AS fmml_placed,
        CAST(COALESCE(s.khub_students, 0) AS BIGINT) AS khub_students,
        CAST(s.max_ctc AS DECIMAL(6,2)) AS max_ctc
      FROM i LEFT JOIN s ON s.branch = i.branch)
SELECT branch, total_students, placed_students,
  CAST(CASE WHEN total_students = 0 THEN NULL ELSE CAST((20000 * placed_students + total_students) // (2 * total_students) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS placement_rate,
  fmml_placed, khub_students, max_ctc
FROM j 
), t AS (SELECT CAST(COALESCE(SUM(total_students), 0) AS BIGINT) AS total_students,
   CAST(COALESCE(SUM(placed_students), 0) AS BIGINT) AS placed_students,
   CAST(COALESCE(SUM(fmml_placed), 0) AS BIGINT) AS fmml_placed,
   CAST(COALESCE(SUM(khub_students), 0) AS BIGINT) AS khub_students FROM bs)
SELECT total_students, placed_students,
  CAST(CASE WHEN total_students = 0 THEN 0 ELSE CAST((2000 * placed_students + total_students) // (2 * total_students) AS DECIMAL(20,0)) * 0.1 END AS DECIMAL(10,1)) AS placement_rate,
  fmml_placed, khub_students FROM t

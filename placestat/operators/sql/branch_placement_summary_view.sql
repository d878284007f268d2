WITH pl AS (SELECT DISTINCT roll_no FROM placements),
cp AS (SELECT DISTINCT roll_no FROM placements WHERE source IN ('On-Campus','Off-Campus','Pool')),
mx AS (SELECT roll_no, MAX(ctc_lpa) AS m FROM placements GROUP BY roll_no),
fm AS (SELECT DISTINCT roll_no FROM fmml_participation),
kh AS (SELECT DISTINCT roll_no FROM khub_participation),
i AS (SELECT branch, passout_year, college, SUM(total_students) AS total_students FROM yearly_intake GROUP BY 1, 2, 3),
s AS (SELECT st.branch, st.passout_year, st.college,
        COUNT(*) FILTER (WHERE st.roll_no IN (SELECT roll_no FROM cp)) AS placed_students,
        COUNT(*) FILTER (WHERE st.roll_no IN (SELECT roll_no FROM fm) AND st.roll_no IN (SELECT roll_no FROM pl)) AS fmml_placed,
        COUNT(*) FILTER (WHERE st.roll_no IN (SELECT roll_no FROM kh) AND st.roll_no IN (SELECT roll_no FROM pl)) AS khub_students,
        MAX(mx.m) AS max_ctc
      FROM students st LEFT JOIN mx ON mx.roll_no = st.roll_no GROUP BY 1, 2, 3)
SELECT i.branch, i.passout_year, i.college, CAST(i.total_students AS BIGINT) AS total_students,
  CAST(COALESCE(s.placed_students, 0) AS BIGINT) AS placed_students,
  CAST(COALESCE(s.fmml_placed, 0) AS BIGINT) AS fmml_placed,
  CAST(COALESCE(s.khub_students, 0) AS BIGINT) AS khub_students,
  CAST(COALESCE(s.fmml_placed, 0) AS BIGINT) AS fmml_and_placed,
  CAST(COALESCE(s.khub_students, 0) AS BIGINT) AS khub_and_placed,
  CAST(s.max_ctc AS DECIMAL(6,2)) AS max_ctc
FROM i LEFT JOIN s ON s.branch = i.branch AND s.passout_year = i.passout_year AND s.college = i.college
ORDER BY i.passout_year, i.branch, i.college

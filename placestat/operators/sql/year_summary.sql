WITH i AS (SELECT passout_year, SUM(total_students) AS total_students FROM yearly_intake GROUP BY passout_year),
pl AS (SELECT DISTINCT roll_no FROM placements),
cp AS (SELECT DISTINCT roll_no FROM placements WHERE source IN ('On-Campus','Off-Campus','Pool')),
fm AS (SELECT DISTINCT roll_no FROM fmml_participation),
kh AS (SELECT DISTINCT roll_no FROM khub_participation),
s AS (SELECT st.passout_year,
        COUNT(*) FILTER (WHERE st.roll_no IN (SELECT roll_no FROM cp)) AS campus_placed,
        COUNT(*) FILTER (WHERE st.roll_no IN (SELECT roll_no FROM fm)) AS fmml_registered,
        COUNT(*) FILTER (WHERE st.roll_no IN (SELECT roll_no FROM fm) AND st.roll_no IN (SELECT roll_no FROM pl)) AS fmml_placed,
        COUNT(*) FILTER (WHERE st.roll_no IN (SELECT roll_no FROM kh)) AS khub_registered,
        COUNT(*) FILTER (WHERE st.roll_no IN (SELECT roll_no FROM kh) AND st.roll_no IN (SELECT roll_no FROM pl)) AS khub_placed,
        COUNT(*) FILTER (WHERE st.roll_no IN (SELECT roll_no FROM pl)) AS total_placed
      FROM students st GROUP BY st.passout_year),
j AS (SELECT i.passout_year, CAST(i.total_students AS BIGINT) AS total_students,
        CAST(COALESCE(campus_placed, 0) AS BIGINT) AS campus_placed,
        CAST(COALESCE(fmml_registered, 0) AS BIGINT) AS fmml_registered,
        CAST(COALESCE(fmml_placed, 0) AS BIGINT) AS fmml_placed,
        CAST(COALESCE(khub_registered, 0) AS BIGINT) AS khub_registered,
        CAST(COALESCE(khub_placed, 0) AS BIGINT) AS khub_placed,
        CAST(COALESCE(total_placed, 0) AS BIGINT) AS total_placed
      FROM i LEFT JOIN s ON s.passout_year = i.passout_year)
SELECT passout_year, total_students, campus_placed,
  CAST(CASE WHEN total_students = 0 THEN NULL ELSE CAST((20000 * campus_placed + total_students) // (2 * total_students) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS campus_pct,
  fmml_registered, fmml_placed,
  CAST(CASE WHEN fmml_registered = 0 THEN NULL ELSE CAST((20000 * fmml_placed + fmml_registered) // (2 * fmml_registered) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS fmml_pct,
  khub_registered, khub_placed,
  CAST(CASE WHEN khub_registered = 0 THEN NULL ELSE CAST((20000 * khub_placed + khub_registered) // (2 * khub_registered) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS khub_pct,
  total_placed,
  CAST(CASE WHEN total_students = 0 THEN NULL ELSE CAST((20000 * total_placed + total_students) // (2 * total_students) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS total_pct
FROM j ORDER BY passout_year

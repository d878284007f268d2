WITH s AS (SELECT passout_year, college, branch, COUNT(*) AS students FROM students GROUP BY 1, 2, 3),
i AS (SELECT passout_year, college, branch, SUM(total_students) AS intake_total FROM yearly_intake GROUP BY 1, 2, 3)
SELECT COALESCE(s.passout_year, i.passout_year) AS passout_year, COALESCE(s.college, i.college) AS college,
  COALESCE(s.branch, i.branch) AS branch, CAST(COALESCE(s.students, 0) AS BIGINT) AS students,
  CAST(i.intake_total AS INTEGER) AS intake_total,
  CASE WHEN i.intake_total IS NULL THEN 'no_intake' ELSE 'no_students' END AS issue
FROM s FULL OUTER JOIN i ON s.passout_year = i.passout_year AND s.college = i.college AND s.branch = i.branch
WHERE s.students IS NULL OR i.intake_total IS NULL
ORDER BY 1, 2, 3

WITH i AS (SELECT branch, passout_year, SUM(total_students) AS intake FROM yearly_intake GROUP BY 1, 2),
cp AS (SELECT DISTINCT roll_no FROM placements WHERE source IN ('On-Campus','Off-Campus','Pool')),
s AS (SELECT branch, passout_year, COUNT(*) AS campus_placed FROM students WHERE roll_no IN (SELECT roll_no FROM cp) GROUP BY 1, 2),
j AS (SELECT i.branch, i.passout_year, CAST(i.intake AS BIGINT) AS intake, CAST(COALESCE(s.campus_placed, 0) AS BIGINT) AS campus_placed
      FROM i LEFT JOIN s ON s.branch = i.branch AND s.passout_year = i.passout_year),
r AS (SELECT *, CAST(CASE WHEN intake = 0 THEN NULL ELSE CAST((20000 * campus_placed + intake) // (2 * intake) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS rate FROM j)
SELECT branch, passout_year, intake, campus_placed, rate,
  CAST(rate - LAG(rate) OVER (PARTITION BY branch ORDER BY passout_year) AS DECIMAL(10,2)) AS change
FROM r ORDER BY branch, passout_year

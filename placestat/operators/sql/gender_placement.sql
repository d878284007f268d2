WITH s AS (SELECT passout_year, gender, roll_no IN (SELECT roll_no FROM placements) AS placed FROM students),
g AS (SELECT passout_year, gender, COUNT(*) AS registered, COUNT(*) FILTER (WHERE placed) AS placed FROM s GROUP BY 1, 2)
SELECT passout_year, gender, CAST(registered AS BIGINT) AS registered, CAST(placed AS BIGINT) AS placed,
  CAST(CAST((20000 * placed + registered) // (2 * registered) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS placed_pct
FROM g ORDER BY 1, 2 NULLS LAST

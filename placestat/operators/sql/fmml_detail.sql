WITH oc AS (SELECT roll_no, COUNT(*) AS n FROM placements GROUP BY roll_no),
f AS (SELECT f.fmml_batch, f.status, f.roll_no, f.score, GREATEST(1, COALESCE(oc.n, 0)) AS w, COALESCE(oc.n, 0) AS offers
      FROM fmml_participation f LEFT JOIN oc ON oc.roll_no = f.roll_no),
g AS (SELECT fmml_batch, status, SUM(w) AS participants,
        COUNT(DISTINCT CASE WHEN offers > 0 THEN roll_no END) AS placed,
        SUM(score * w) AS ssum, SUM(CASE WHEN score IS NOT NULL THEN w END) AS scnt
      FROM f GROUP BY fmml_batch, status)
SELECT fmml_batch, status, CAST(participants AS BIGINT) AS participants, CAST(placed AS BIGINT) AS placed,
  CAST(CASE WHEN scnt IS NULL OR scnt = 0 THEN NULL
       ELSE CAST((2 * CAST(ssum * 100 AS HUGEINT) + scnt) // (2 * scnt) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_score
FROM g ORDER BY fmml_batch ASC NULLS LAST, status

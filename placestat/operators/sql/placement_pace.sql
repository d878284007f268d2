WITH names(x) AS (VALUES ('NA'), ('N/A'), ('N.A'), ('N.A.'), ('NA.'), ('NONE'), ('NIL'), ('-'), ('--')),
real_offers AS (
  SELECT roll_no, nullif(offer_date, DATE '1970-01-01') AS d FROM placements
  WHERE upper(trim(company_name)) NOT IN (SELECT x FROM names)),
student AS (
  SELECT s.passout_year AS y, CAST(date_trunc('month', (SELECT min(d) FROM real_offers o WHERE o.roll_no = s.roll_no)) AS DATE) AS m,
         s.roll_no IN (SELECT roll_no FROM real_offers) AS offered
  FROM students s),
span AS (
  SELECT y, min(m) AS lo, max(m) AS hi, count(*) AS n, count(*) FILTER (WHERE offered AND m IS NULL) AS undated FROM student GROUP BY y),
grid AS (
  SELECT y, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span WHERE lo IS NOT NULL),
share AS (
  SELECT g.y, g.m, (SELECT count(*) FROM student s WHERE s.y = g.y AND s.m = g.m) AS newly,
         (SELECT count(*) FROM student s WHERE s.y = g.y AND s.m <= g.m) AS so_far
  FROM grid g)
SELECT a.y, a.m, a.newly, a.so_far, CAST(floor((20000 * a.so_far + n.n) / (2 * n.n)) / 100 AS DECIMAL(10,2)),
       CASE WHEN p.lo IS NOT NULL THEN CAST(floor((20000 *
         (SELECT count(*) FROM student s WHERE s.y = a.y - 1 AND s.m <= a.m - INTERVAL 12 MONTH) + p.n) / (2 * p.n)) / 100 AS DECIMAL(10,2)) END,
       n.undated
FROM share a JOIN span n ON n.y = a.y LEFT JOIN span p ON p.y = a.y - 1
ORDER BY 1, 2

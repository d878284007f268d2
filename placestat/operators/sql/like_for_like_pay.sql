WITH offer AS (
  SELECT s.passout_year AS y, lower(trim(p.company_name)) AS company, CAST(p.ctc_lpa AS DOUBLE) AS pay
  FROM placements p JOIN students s USING (roll_no)
  WHERE p.ctc_lpa > 0 AND upper(trim(p.company_name)) NOT IN ('NA', 'N/A', 'N.A', 'N.A.', 'NA.', 'NONE', 'NIL', '-', '--')),
priced AS (
  SELECT o.*, (SELECT max(e.y) FROM offer e WHERE e.y < o.y) AS prev FROM offer o),
compared AS (
  SELECT p.*, (SELECT avg(e.pay) FROM offer e WHERE e.y = p.prev AND e.company = p.company) AS once FROM priced p)
SELECT y, count(*), avg(pay), avg(pay) / (SELECT avg(e.pay) FROM offer e WHERE e.y = any_value(prev)),
       count(once), sum(pay) FILTER (WHERE once IS NOT NULL) / sum(once)
FROM compared GROUP BY y ORDER BY y

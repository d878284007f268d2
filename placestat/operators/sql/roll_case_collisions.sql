WITH s AS (SELECT upper(trim(roll_no)) AS norm_roll, roll_no, name, passout_year FROM students),
g AS (SELECT norm_roll, COUNT(*) AS group_size FROM s GROUP BY norm_roll HAVING COUNT(*) > 1)
SELECT s.norm_roll, s.roll_no, s.name, s.passout_year, CAST(g.group_size AS BIGINT) AS group_size
FROM s JOIN g ON g.norm_roll = s.norm_roll ORDER BY s.norm_roll, s.roll_no

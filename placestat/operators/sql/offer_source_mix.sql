SELECT s.passout_year, p.source, CAST(COUNT(*) AS BIGINT) AS offers, CAST(COUNT(DISTINCT p.roll_no) AS BIGINT) AS students,
  CAST(ROUND(CAST(quantile_cont(CAST(p.ctc_lpa AS DOUBLE), 0.5) AS DECIMAL(9,3)), 2) AS DECIMAL(10,2)) AS median_ctc
FROM placements p JOIN students s ON s.roll_no = p.roll_no GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST

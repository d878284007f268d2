SELECT offer_type, CAST(COUNT(*) AS BIGINT) AS offer_count,
  CAST(COUNT(DISTINCT roll_no) AS BIGINT) AS student_count,
  CAST(MIN(ctc_lpa) AS DECIMAL(6,2)) AS min_ctc, CAST(MAX(ctc_lpa) AS DECIMAL(6,2)) AS max_ctc,
  CAST(ROUND(CAST(quantile_cont(CAST(ctc_lpa AS DOUBLE), 0.5) AS DECIMAL(9,3)), 2) AS DECIMAL(10,2)) AS median_ctc
FROM placements GROUP BY offer_type
ORDER BY max_ctc DESC NULLS FIRST, offer_type ASC NULLS LAST

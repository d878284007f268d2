WITH m AS (SELECT DISTINCT roll_no FROM fmml_participation),
p AS (SELECT * FROM placements WHERE TRUE)
SELECT CASE WHEN m.roll_no IS NOT NULL THEN 'FMML' ELSE 'Non-FMML' END AS group_label,
  CAST(COUNT(DISTINCT p.roll_no) AS BIGINT) AS placed_students,
  CAST(MAX(p.ctc_lpa) AS DECIMAL(6,2)) AS max_ctc,
  CAST(MIN(p.ctc_lpa) AS DECIMAL(6,2)) AS min_ctc,
  CAST(ROUND(CAST(quantile_cont(CAST(p.ctc_lpa AS DOUBLE), 0.5) AS DECIMAL(9,3)), 2) AS DECIMAL(10,2)) AS median_ctc,
  CAST(COUNT(DISTINCT CASE WHEN p.offer_type = 'IT' THEN p.roll_no END) AS BIGINT) AS it_offers,
  CAST(COUNT(DISTINCT CASE WHEN p.offer_type = 'Non-IT' THEN p.roll_no END) AS BIGINT) AS non_it_offers
FROM p LEFT JOIN m ON m.roll_no = p.roll_no
GROUP BY 1 ORDER BY 1 

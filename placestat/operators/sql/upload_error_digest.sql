WITH h AS (SELECT passout_year, upload_type, records_added, records_skipped,
  len(list_filter(string_split(COALESCE(errors, ''), chr(10)), lambda x: x <> '')) AS lines FROM upload_history)
SELECT passout_year, upload_type, CAST(COUNT(*) AS BIGINT) AS uploads,
  CAST(COALESCE(SUM(records_added), 0) AS BIGINT) AS added, CAST(COALESCE(SUM(records_skipped), 0) AS BIGINT) AS skipped,
  CAST(SUM(lines) AS BIGINT) AS error_lines,
  CASE WHEN COALESCE(SUM(records_added), 0) + COALESCE(SUM(records_skipped), 0) = 0 THEN NULL
       ELSE CAST(COALESCE(SUM(records_skipped), 0) AS DOUBLE) / (COALESCE(SUM(records_added), 0) + COALESCE(SUM(records_skipped), 0)) END AS skip_share
FROM h GROUP BY 1, 2 ORDER BY 1, 2

WITH r AS (SELECT upload_seq, COUNT(*) AS n FROM (SELECT DISTINCT upload_seq, sheet_index, row_no FROM sheet_rows) GROUP BY upload_seq),
b AS (SELECT upload_seq, uploaded_at,
        COALESCE(MAX(uploaded_at) OVER (ORDER BY upload_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > uploaded_at, FALSE) AS late
      FROM upload_batches)
SELECT CAST(b.uploaded_at AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS uploads,
  CAST(COALESCE(SUM(r.n), 0) AS BIGINT) AS raw_rows, CAST(COUNT(*) FILTER (WHERE b.late) AS BIGINT) AS late_uploads
FROM b LEFT JOIN r ON r.upload_seq = b.upload_seq GROUP BY 1 ORDER BY 1

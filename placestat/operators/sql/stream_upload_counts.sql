WITH r AS (SELECT DISTINCT ON (upload_seq, sheet_index, row_no) upload_seq, sheet_index, row_no, cells FROM sheet_rows),
f AS (SELECT upload_seq, sheet_index,
        CASE WHEN len(cells) = 0 OR len(list_filter(cells, lambda c: trim(COALESCE(c.text, ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279)) <> '')) = 0 THEN 1 ELSE 0 END AS blank
      FROM r),
g AS (SELECT upload_seq, CAST(COUNT(DISTINCT sheet_index) AS BIGINT) AS sheets, CAST(COUNT(*) AS BIGINT) AS raw_rows,
        CAST(SUM(blank) AS BIGINT) AS blank_rows FROM f GROUP BY upload_seq)
SELECT g.upload_seq, b.file_name, b.passout_year, g.sheets, g.raw_rows, g.blank_rows
FROM g LEFT JOIN upload_batches b ON b.upload_seq = g.upload_seq ORDER BY g.upload_seq

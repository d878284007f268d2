WITH s AS (SELECT DISTINCT upload_seq, sheet_index, sheet_name FROM sheet_rows),
k AS (SELECT * FROM (VALUES ('placements', 1), ('fmml', 2), ('khub', 3)) AS k(upload_type, pos)),
m AS (SELECT s.*, k.upload_type, k.pos,
        CASE k.upload_type
          WHEN 'placements' THEN contains(regexp_replace(lower(sheet_name), '\s+', '', 'g'), 'placement')
                              OR contains(regexp_replace(lower(sheet_name), '\s+', '', 'g'), 'placed')
          WHEN 'fmml' THEN contains(regexp_replace(lower(sheet_name), '\s+', '', 'g'), 'fmml')
          ELSE contains(regexp_replace(lower(sheet_name), '\s+', '', 'g'), 'khub') END AS hit
      FROM s, k),
c AS (SELECT upload_seq, upload_type,
        MIN(sheet_index) FILTER (WHERE hit) AS by_name_idx,
        MIN(sheet_index) FILTER (WHERE sheet_index = pos) AS by_pos_idx
      FROM m GROUP BY 1, 2)
SELECT c.upload_seq, c.upload_type, CAST(COALESCE(by_name_idx, by_pos_idx) AS INTEGER) AS sheet_index,
  s.sheet_name, by_name_idx IS NOT NULL AS by_name
FROM c JOIN s ON s.upload_seq = c.upload_seq AND s.sheet_index = COALESCE(by_name_idx, by_pos_idx)
ORDER BY 1, 2

SELECT CAST(COUNT(*) AS BIGINT) AS total, CAST(ceil(COUNT(*) / 20.0) AS BIGINT) AS total_pages
FROM placements p JOIN students s ON s.roll_no = p.roll_no

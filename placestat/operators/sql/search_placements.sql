SELECT p.*, s.name, s.branch, s.college, s.passout_year
FROM placements p JOIN students s ON s.roll_no = p.roll_no
ORDER BY p.ctc_lpa DESC NULLS FIRST, p.placement_id ASC LIMIT 20 OFFSET 0

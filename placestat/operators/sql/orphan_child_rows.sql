SELECT * FROM (
  SELECT 'placements' AS table_name, placement_id AS id, roll_no FROM placements WHERE roll_no NOT IN (SELECT roll_no FROM students)
  UNION ALL SELECT 'fmml_participation', id, roll_no FROM fmml_participation WHERE roll_no NOT IN (SELECT roll_no FROM students)
  UNION ALL SELECT 'khub_participation', id, roll_no FROM khub_participation WHERE roll_no NOT IN (SELECT roll_no FROM students))
ORDER BY table_name, id

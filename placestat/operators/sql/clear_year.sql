WITH c AS (SELECT roll_no FROM students WHERE passout_year = 2024)
SELECT * FROM (VALUES
  ('placements', (SELECT CAST(COUNT(*) AS BIGINT) FROM placements WHERE roll_no IN (SELECT roll_no FROM c))),
  ('fmml_participation', (SELECT CAST(COUNT(*) AS BIGINT) FROM fmml_participation WHERE roll_no IN (SELECT roll_no FROM c))),
  ('khub_participation', (SELECT CAST(COUNT(*) AS BIGINT) FROM khub_participation WHERE roll_no IN (SELECT roll_no FROM c))),
  ('students', (SELECT CAST(COUNT(*) AS BIGINT) FROM c)),
  ('upload_history', (SELECT CAST(COUNT(*) AS BIGINT) FROM upload_history WHERE passout_year = 2024))
) AS t(table_name, deleted)

WITH u AS (SELECT intake_id, total_students, edit_seq FROM intake_edits
           WHERE action = 'update' AND total_students > 0 AND intake_id IN (SELECT id FROM yearly_intake)),
l AS (SELECT intake_id, arg_max(total_students, edit_seq) AS total FROM u GROUP BY intake_id)
SELECT y.id, y.passout_year, y.college, y.branch, CAST(COALESCE(l.total, y.total_students) AS INTEGER) AS total_students
FROM yearly_intake y LEFT JOIN l ON l.intake_id = y.id

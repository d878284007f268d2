SELECT id, passout_year, college, branch, total_students FROM yearly_intake
WHERE id NOT IN (SELECT intake_id FROM intake_edits WHERE action = 'delete' AND intake_id IS NOT NULL)

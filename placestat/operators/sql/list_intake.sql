SELECT id, passout_year, college, branch, total_students FROM yearly_intake
ORDER BY passout_year, college, branch LIMIT 20

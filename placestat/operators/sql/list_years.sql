SELECT DISTINCT passout_year FROM yearly_intake ORDER BY passout_year DESC

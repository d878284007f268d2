SELECT DISTINCT branch FROM students ORDER BY branch

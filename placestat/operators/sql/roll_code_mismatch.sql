WITH s AS (
  SELECT roll_no, college, branch,
    CASE substr(upper(roll_no), 3, 2) WHEN 'JN' THEN 'KIEW' WHEN 'B2' THEN 'KIET' WHEN '6Q' THEN 'KIEK' END AS code_college,
    CASE substr(upper(roll_no), 7, 2) WHEN '01' THEN 'CIVIL' WHEN '02' THEN 'EEE' WHEN '03' THEN 'MECH'
      WHEN '04' THEN 'ECE' WHEN '05' THEN 'CSE' WHEN '42' THEN 'CSM' WHEN '43' THEN 'CAI'
      WHEN '44' THEN 'CSD' WHEN '45' THEN 'AID' WHEN '46' THEN 'CSC' END AS code_branch
  FROM students WHERE length(upper(roll_no)) >= 8)
SELECT * FROM s
WHERE (code_college IS NOT NULL AND code_college <> college) OR (code_branch IS NOT NULL AND code_branch <> branch)
ORDER BY roll_no

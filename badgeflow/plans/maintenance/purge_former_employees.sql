-- Rows of employees who left before 2018, per table and employee.
WITH roster AS (SELECT DISTINCT empid FROM employees WHERE empid IS NOT NULL),
alike AS (
  SELECT ltrim(trim(empid, ' '), '0') AS text, min(empid) AS one FROM roster GROUP BY 1 HAVING count(*) = 1 AND text <> ''
),
stored AS (
  SELECT 'office_sessions' AS table_name, empId AS id FROM office_sessions
  UNION ALL SELECT 'office_summary', empid FROM office_summary
),
owned AS (
  SELECT table_name, coalesce(r.empid, a.one) AS empid
  FROM stored s
  LEFT JOIN roster r ON r.empid = s.id
  LEFT JOIN alike a ON r.empid IS NULL AND a.text = ltrim(trim(s.id, ' '), '0')
)
SELECT table_name, empid, count(*) AS deleted FROM owned
WHERE empid IN (SELECT empid FROM employees WHERE left_on < DATE '2018-01-01')
GROUP BY ALL

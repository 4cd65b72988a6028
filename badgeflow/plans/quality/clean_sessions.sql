-- Distinct good sessions under the roster's id, with their number of copies.
WITH roster AS (SELECT DISTINCT empid FROM employees WHERE empid IS NOT NULL),
alike AS (
  SELECT ltrim(trim(empid, ' '), '0') AS text, min(empid) AS one FROM roster GROUP BY 1 HAVING count(*) = 1 AND text <> ''
),
matched AS (
  SELECT coalesce(r.empid, a.one) AS empId, s.loginTime, s.logoutTime
  FROM office_sessions s
  LEFT JOIN roster r ON r.empid = s.empId
  LEFT JOIN alike a ON r.empid IS NULL AND a.text = ltrim(trim(s.empId, ' '), '0')
)
SELECT empId, loginTime, logoutTime, count(*) AS copies FROM matched
WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime >= loginTime
GROUP BY ALL

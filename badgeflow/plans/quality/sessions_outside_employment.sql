-- Roster employees' sessions on a local login day before joining or after leaving.
SELECT s.empId, s.loginTime, s.logoutTime, CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS login_day, e.joined_on, e.left_on
FROM office_sessions s JOIN employees e ON s.empId = e.empid
WHERE s.loginTime IS NOT NULL
  AND (CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) < e.joined_on OR (e.left_on IS NOT NULL AND CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) > e.left_on))

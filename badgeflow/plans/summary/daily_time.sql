-- Total time in office per employee and local (UTC+05:30) login day.
WITH kept AS (
  SELECT empId AS empid, loginTime, logoutTime,
         logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
)
SELECT empid, strftime(d, '%Y-%m-%d') AS date, CAST(sum(dur) AS BIGINT) AS timeinoffice
FROM kept GROUP BY empid, d

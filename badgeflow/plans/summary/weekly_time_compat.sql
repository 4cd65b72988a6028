-- Weekly totals keyed with the legacy week-based year.
WITH kept AS (
  SELECT empId AS empid, loginTime, logoutTime,
         logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
)
SELECT empid, CAST(year(d + CAST(6 - dayofweek(d) AS INTEGER)) AS VARCHAR) || '-' || lpad(CAST(month(d) AS VARCHAR), 2, '0') || 'm ' || CAST((dayofyear(d + CAST(6 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS VARCHAR) || 'w' AS date, CAST(sum(dur) AS BIGINT) AS timeinoffice
FROM kept GROUP BY ALL

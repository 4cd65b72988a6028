-- 0 followed by each employee's distinct non-zero daily first logins, ascending, one row per element.
WITH kept AS (
  SELECT empId AS empid, loginTime, logoutTime,
         logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
daily AS (SELECT empid, d, min(sec) AS first FROM kept GROUP BY empid, d),
vals AS (SELECT DISTINCT empid, first AS arrival FROM daily WHERE first <> 0
         UNION ALL SELECT DISTINCT empid, 0 FROM daily)
SELECT empid, CAST(row_number() OVER (PARTITION BY empid ORDER BY arrival) - 1 AS INTEGER) AS pos, CAST(arrival AS BIGINT) AS arrival
FROM vals

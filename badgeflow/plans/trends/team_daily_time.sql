-- Time and distinct employees per team and local day, roster ids only.
WITH kept AS (
  SELECT empId AS empid, logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
daily AS (SELECT empid, d, CAST(sum(dur) AS BIGINT) AS t, min(sec) AS first FROM kept GROUP BY empid, d)
SELECT e.team, k.d AS date, CAST(sum(k.dur) AS BIGINT) AS timeinoffice, count(DISTINCT k.empid) AS employees
FROM kept k JOIN employees e ON k.empid = e.empid GROUP BY ALL

-- Trailing seven-day total on each login day.
WITH kept AS (
  SELECT empId AS empid, logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
daily AS (SELECT empid, d, CAST(sum(dur) AS BIGINT) AS t, min(sec) AS first FROM kept GROUP BY empid, d)
SELECT a.empid, a.d AS date, CAST(sum(b.t) AS BIGINT) AS rolling_7d
FROM daily a JOIN daily b ON a.empid = b.empid AND b.d BETWEEN CAST(a.d - 6 AS DATE) AND a.d
GROUP BY a.empid, a.d

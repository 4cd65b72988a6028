-- Days whose first login exceeds the employee's median arrival by more than 900 seconds.
WITH kept AS (
  SELECT empId AS empid, logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
daily AS (SELECT empid, d, CAST(sum(dur) AS BIGINT) AS t, min(sec) AS first FROM kept GROUP BY empid, d),
arr AS (SELECT empid, list_sort(list(DISTINCT first) FILTER (WHERE first <> 0)) AS a FROM daily GROUP BY empid),
med AS (SELECT empid, CAST((a[(len(a) + 1) // 2] + a[len(a) // 2 + 1]) // 2 AS BIGINT) AS m FROM arr WHERE len(a) > 0)
SELECT daily.empid, d AS date, CAST(first AS BIGINT) AS firstlogintime, m AS expectedtimeinoffice, CAST(first - m AS BIGINT) AS late_seconds
FROM daily JOIN med USING (empid) WHERE first > m + 900

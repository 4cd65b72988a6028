-- Median of each employee's distinct non-zero daily first logins.
WITH kept AS (
  SELECT empId AS empid, loginTime, logoutTime,
         logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
daily AS (SELECT empid, d, min(sec) AS first FROM kept GROUP BY empid, d),
arr AS (
  SELECT empid, list_sort(list(DISTINCT first) FILTER (WHERE first <> 0)) AS a FROM daily GROUP BY empid
), med AS (
  SELECT empid, CASE WHEN len(a) > 0 THEN CAST((a[(len(a) + 1) // 2] + a[len(a) // 2 + 1]) // 2 AS BIGINT) END AS expectedtimeinoffice FROM arr
)
SELECT empid, expectedtimeinoffice FROM med

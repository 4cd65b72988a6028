-- Sunday-start whole-week totals with the previous week's total.
WITH kept AS (
  SELECT empId AS empid, logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
daily AS (SELECT empid, d, CAST(sum(dur) AS BIGINT) AS t, min(sec) AS first FROM kept GROUP BY empid, d),
wk AS (SELECT empid, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS ws, CAST(sum(dur) AS BIGINT) AS total FROM kept GROUP BY ALL)
SELECT a.empid, a.ws AS week_start, a.total, b.total AS previous_total, a.total - b.total AS change
FROM wk a LEFT JOIN wk b ON a.empid = b.empid AND b.ws = CAST(a.ws - 7 AS DATE)

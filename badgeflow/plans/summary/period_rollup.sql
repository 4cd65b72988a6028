-- Day, week and month rows; first login on day rows, 0 elsewhere.
WITH kept AS (
  SELECT empId AS empid, loginTime, logoutTime,
         logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
)
SELECT empid, strftime(d, '%Y-%m-%d') AS date, CAST(sum(dur) AS BIGINT) AS timeinoffice, CAST(min(sec) AS BIGINT) AS firstlogintime
FROM kept GROUP BY empid, d
UNION ALL
SELECT empid, strftime(d, '%Y-%m') || 'm ' || CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS VARCHAR) || 'w' AS date, CAST(sum(dur) AS BIGINT), CAST(0 AS BIGINT) FROM kept GROUP BY ALL
UNION ALL
SELECT empid, strftime(d, '%Y-%m') || 'm' AS date, CAST(sum(dur) AS BIGINT), CAST(0 AS BIGINT) FROM kept GROUP BY ALL

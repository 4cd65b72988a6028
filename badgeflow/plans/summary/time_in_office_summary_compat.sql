-- The legacy summary: week-based years in keys, duration and first-login columns exchanged.
WITH kept AS (
  SELECT empId AS empid, loginTime, logoutTime,
         logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
periods AS (
  SELECT empid, strftime(d, '%Y-%m-%d') AS date, CAST(sum(dur) AS BIGINT) AS tio, CAST(min(sec) AS BIGINT) AS flt
  FROM kept GROUP BY empid, d
  UNION ALL SELECT empid, CAST(year(d + CAST(6 - dayofweek(d) AS INTEGER)) AS VARCHAR) || '-' || lpad(CAST(month(d) AS VARCHAR), 2, '0') || 'm ' || CAST((dayofyear(d + CAST(6 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS VARCHAR) || 'w' AS date, CAST(sum(dur) AS BIGINT), 0 FROM kept GROUP BY ALL
  UNION ALL SELECT empid, CAST(year(d + CAST(6 - dayofweek(d) AS INTEGER)) AS VARCHAR) || '-' || lpad(CAST(month(d) AS VARCHAR), 2, '0') || 'm' AS date, CAST(sum(dur) AS BIGINT), 0 FROM kept GROUP BY ALL
),
daily AS (SELECT empid, d, min(sec) AS first FROM kept GROUP BY empid, d),
arr AS (
  SELECT empid, list_sort(list(DISTINCT first) FILTER (WHERE first <> 0)) AS a FROM daily GROUP BY empid
), med AS (
  SELECT empid, CASE WHEN len(a) > 0 THEN CAST((a[(len(a) + 1) // 2] + a[len(a) // 2 + 1]) // 2 AS BIGINT) END AS expectedtimeinoffice FROM arr
)
SELECT r.empid, r.date, r.flt AS timeinoffice, r.tio AS firstlogintime, m.expectedtimeinoffice
FROM periods r JOIN med m USING (empid)

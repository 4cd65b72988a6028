-- Stored summary (exchange undone) with rows replaced by the summary of all sessions where keys match.
WITH kept AS (
  SELECT empId AS empid, logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
periods AS (
  SELECT empid, strftime(d, '%Y-%m-%d') AS date, CAST(sum(dur) AS BIGINT) AS tio, CAST(min(sec) AS BIGINT) AS flt FROM kept GROUP BY empid, d
  UNION ALL SELECT empid, strftime(d, '%Y-%m') || 'm ' || CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS VARCHAR) || 'w', CAST(sum(dur) AS BIGINT), 0 FROM kept GROUP BY ALL
  UNION ALL SELECT empid, strftime(d, '%Y-%m') || 'm', CAST(sum(dur) AS BIGINT), 0 FROM kept GROUP BY ALL
),
daily AS (SELECT empid, d, min(sec) AS first FROM kept GROUP BY empid, d),
arr AS (SELECT empid, list_sort(list(DISTINCT first) FILTER (WHERE first <> 0)) AS a FROM daily GROUP BY empid),
med AS (SELECT empid, CASE WHEN len(a) > 0 THEN CAST((a[(len(a) + 1) // 2] + a[len(a) // 2 + 1]) // 2 AS BIGINT) END AS m FROM arr),
new AS (SELECT p.empid, p.date, p.tio AS timeinoffice, p.flt AS firstlogintime, med.m AS expectedtimeinoffice FROM periods p JOIN med USING (empid))
SELECT * FROM new
UNION ALL
SELECT s.empid, s.date, s.firstlogintime, s.timeinoffice, s.expectedtimeinoffice FROM office_summary s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.empid = s.empid AND n.date = s.date)

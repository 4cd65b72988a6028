-- Keys on which the stored summary and that of all sessions differ.
WITH fresh AS (
  -- Day, week and month totals, daily first logins and the employee's median arrival on every row.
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
    UNION ALL SELECT empid, strftime(d, '%Y-%m') || 'm ' || CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS VARCHAR) || 'w' AS date, CAST(sum(dur) AS BIGINT), 0 FROM kept GROUP BY ALL
    UNION ALL SELECT empid, strftime(d, '%Y-%m') || 'm' AS date, CAST(sum(dur) AS BIGINT), 0 FROM kept GROUP BY ALL
  ),
  daily AS (SELECT empid, d, min(sec) AS first FROM kept GROUP BY empid, d),
  arr AS (
    SELECT empid, list_sort(list(DISTINCT first) FILTER (WHERE first <> 0)) AS a FROM daily GROUP BY empid
  ), med AS (
    SELECT empid, CASE WHEN len(a) > 0 THEN CAST((a[(len(a) + 1) // 2] + a[len(a) // 2 + 1]) // 2 AS BIGINT) END AS expectedtimeinoffice FROM arr
  )
  SELECT r.empid, r.date, r.tio AS timeinoffice, r.flt AS firstlogintime, m.expectedtimeinoffice
  FROM periods r JOIN med m USING (empid)
),
stored AS (
  SELECT empid, date, count(DISTINCT firstlogintime) AS times, count(DISTINCT timeinoffice) AS firsts,
         min(firstlogintime) AS t, min(timeinoffice) AS f
  FROM office_summary GROUP BY empid, date
),
both_sides AS (
  SELECT empid, date,
         CASE WHEN s.times IS NULL THEN 'only_new' WHEN n.timeinoffice IS NULL THEN 'only_stored'
              WHEN s.times > 1 OR s.firsts > 1 THEN 'ambiguous'
              WHEN s.t <> n.timeinoffice OR s.f <> n.firstlogintime THEN 'changed' END AS status,
         CASE WHEN s.times = 1 THEN s.t END AS stored_time, CASE WHEN s.firsts = 1 THEN s.f END AS stored_first,
         n.timeinoffice AS new_time, n.firstlogintime AS new_first
  FROM stored s FULL JOIN fresh n USING (empid, date)
)
SELECT * FROM both_sides WHERE status IS NOT NULL

-- The report for every configured window and every employee with a kept session.
WITH kept AS (
  SELECT empId AS empid, logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
wk AS (SELECT empid, strftime(d, '%Y-%m') || 'm ' || CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS VARCHAR) || 'w' AS k, sum(dur) AS t FROM kept GROUP BY ALL),
mo AS (SELECT empid, strftime(d, '%Y-%m') || 'm' AS k, sum(dur) AS t FROM kept GROUP BY ALL),
av AS (SELECT w.empid, w.aw, m.am FROM (SELECT empid, avg(t) AS aw FROM wk GROUP BY empid) w
       JOIN (SELECT empid, avg(t) AS am FROM mo GROUP BY empid) m USING (empid)),
p AS (SELECT period_id, TRY_CAST(start_day AS DATE) AS s, TRY_CAST(end_day AS DATE) AS e FROM report_periods),
pdays AS (
  SELECT period_id, d FROM (
    SELECT period_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d FROM p WHERE e >= s
  ) WHERE isodow(d) <= 5
),
pcount AS (SELECT p.period_id, CAST(count(pdays.d) AS BIGINT) AS n FROM p LEFT JOIN pdays USING (period_id) GROUP BY p.period_id),
ed AS (SELECT DISTINCT empid, d FROM kept),
att AS (SELECT period_id, empid, count(*) AS n FROM ed JOIN pdays USING (d) GROUP BY ALL)
SELECT pc.period_id, av.empid, CAST(pc.n - coalesce(att.n, 0) AS BIGINT) AS empabsent, av.aw AS averagetimeperweek, av.am AS averagetimepermonth
FROM av CROSS JOIN pcount pc LEFT JOIN att ON att.period_id = pc.period_id AND att.empid = av.empid

-- Most intervals open at once per local day, and the earliest instant it is reached.
WITH iv AS (
  SELECT row_number() OVER () AS rid, empId AS empid, loginTime AS s, logoutTime AS e
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL AND logoutTime > loginTime
),
ev AS (SELECT t, sum(d) AS d FROM (SELECT s AS t, 1 AS d FROM iv UNION ALL SELECT e, -1 FROM iv) GROUP BY t),
op AS (SELECT t, sum(d) OVER (ORDER BY t) AS o FROM ev),
span AS (SELECT min(CAST(floor((t + 19800) / 86400.0) AS BIGINT)) AS lo, max(CAST(floor((t + 19800) / 86400.0) AS BIGINT)) AS hi FROM ev),
mids AS (SELECT unnest(range(lo, hi + 1)) * 86400 - 19800 AS m FROM span),
mid_open AS (SELECT m AS t, (SELECT coalesce(sum(d), 0) FROM ev WHERE ev.t <= mids.m) AS o FROM mids),
cand AS (SELECT t, o FROM op UNION ALL SELECT t, o FROM mid_open),
byday AS (SELECT CAST(floor((t + 19800) / 86400.0) AS BIGINT) AS dn, t, o FROM cand),
best AS (SELECT dn, max(o) AS mx FROM byday GROUP BY dn)
SELECT CAST(DATE '1970-01-01' + CAST(b.dn AS INTEGER) AS DATE) AS date, CAST(b.mx AS BIGINT) AS peak_sessions, CAST(min(c.t) AS BIGINT) AS peak_at
FROM best b JOIN byday c ON c.dn = b.dn AND c.o = b.mx
WHERE b.mx > 0
GROUP BY b.dn, b.mx

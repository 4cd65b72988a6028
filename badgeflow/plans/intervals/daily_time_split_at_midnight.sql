-- Interval seconds per employee and local (UTC+05:30) day, cut at local midnight.
WITH iv AS (
  SELECT row_number() OVER () AS rid, empId AS empid, loginTime AS s, logoutTime AS e
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL AND logoutTime > loginTime
),
days AS (
  SELECT empid, s, e, unnest(range(CAST(floor((s + 19800) / 86400.0) AS BIGINT), CAST(floor((e - 1 + 19800) / 86400.0) AS BIGINT) + 1)) AS dn
  FROM iv
)
SELECT empid, CAST(DATE '1970-01-01' + CAST(dn AS INTEGER) AS DATE) AS date,
       CAST(sum(least(e, (dn + 1) * 86400 - 19800) - greatest(s, dn * 86400 - 19800)) AS BIGINT) AS timeinoffice
FROM days GROUP BY ALL

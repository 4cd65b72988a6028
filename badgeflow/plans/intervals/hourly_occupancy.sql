-- Distinct employees overlapping each local clock hour.
WITH iv AS (
  SELECT row_number() OVER () AS rid, empId AS empid, loginTime AS s, logoutTime AS e
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL AND logoutTime > loginTime
),
hrs AS (
  SELECT empid, unnest(range(CAST(floor((s + 19800) / 3600.0) AS BIGINT), CAST(floor((e - 1 + 19800) / 3600.0) AS BIGINT) + 1)) AS h
  FROM iv
)
SELECT make_timestamp(h * 3600 * 1000000) AS hour_start, count(DISTINCT empid) AS employees FROM hrs GROUP BY h

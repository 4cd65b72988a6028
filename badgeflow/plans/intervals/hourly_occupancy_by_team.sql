-- Distinct roster employees overlapping each local clock hour, per team.
WITH iv AS (
  SELECT empId AS empid, loginTime AS s, logoutTime AS e
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL AND logoutTime > loginTime
),
hrs AS (
  SELECT DISTINCT empid, unnest(range(CAST(floor((s + 19800) / 3600.0) AS BIGINT), CAST(floor((e - 1 + 19800) / 3600.0) AS BIGINT) + 1)) AS h
  FROM iv
)
SELECT make_timestamp(h * 3600 * 1000000) AS hour_start, r.team, count(*) AS employees
FROM hrs JOIN employees r ON hrs.empid = r.empid
GROUP BY h, r.team

-- Employees linked by sharing a second; each gets the least id reachable through links.
WITH RECURSIVE iv AS (
  SELECT row_number() OVER () AS rid, empId AS empid, loginTime AS s, logoutTime AS e
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL AND logoutTime > loginTime
),
links AS (
  SELECT DISTINCT a.empid AS x, b.empid AS y FROM iv a JOIN iv b ON b.s < a.e AND b.e > a.s AND a.empid <> b.empid
),
reach(empid, other) AS (
  SELECT DISTINCT empid, empid FROM iv
  UNION
  SELECT r.empid, l.y FROM reach r JOIN links l ON l.x = r.other
)
SELECT empid, min(other) AS component FROM reach GROUP BY empid

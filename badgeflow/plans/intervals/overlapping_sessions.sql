-- Intervals sharing at least one second with another interval of the same employee.
WITH iv AS (
  SELECT row_number() OVER () AS rid, empId AS empid, loginTime AS s, logoutTime AS e
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL AND logoutTime > loginTime
)
SELECT a.empid AS empId, a.s AS loginTime, a.e AS logoutTime, count(*) AS overlaps
FROM iv a JOIN iv b ON a.empid = b.empid AND b.s < a.e AND b.e > a.s AND a.rid <> b.rid
GROUP BY a.rid, a.empid, a.s, a.e

-- Overlapping or touching intervals merged per employee; block length and count per local day of block start.
WITH iv AS (
  SELECT empId AS empid, loginTime AS s, max(logoutTime) AS e
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL AND logoutTime > loginTime
  GROUP BY empId, loginTime
),
ordered AS (
  SELECT empid, s, e, max(e) OVER (PARTITION BY empid ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM iv
),
flagged AS (
  SELECT empid, s, e, sum(CASE WHEN prev_max IS NULL OR s > prev_max THEN 1 ELSE 0 END)
           OVER (PARTITION BY empid ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS blk
  FROM ordered
),
blocks AS (SELECT empid, blk, min(s) AS s, max(e) AS e FROM flagged GROUP BY empid, blk)
SELECT empid, CAST(DATE '1970-01-01' + CAST(floor((s + 19800) / 86400.0) AS INTEGER) AS DATE) AS date,
       CAST(sum(e - s) AS BIGINT) AS presence, count(*) AS blocks
FROM blocks GROUP BY ALL

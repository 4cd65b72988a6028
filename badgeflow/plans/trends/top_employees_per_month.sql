-- Ten employees with the most time per calendar month; ties by id.
WITH kept AS (
  SELECT empId AS empid, logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
daily AS (SELECT empid, d, CAST(sum(dur) AS BIGINT) AS t, min(sec) AS first FROM kept GROUP BY empid, d),
m AS (SELECT strftime(d, '%Y-%m') AS month, empid, CAST(sum(dur) AS BIGINT) AS total FROM kept GROUP BY ALL),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY total DESC, empid) AS INTEGER) AS rank, empid, total FROM m)
SELECT * FROM r WHERE rank <= 10

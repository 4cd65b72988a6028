-- Longest run of consecutive attended weekdays and the earliest such run.
WITH kept AS (
  SELECT empId AS empid, logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM office_sessions
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
daily AS (SELECT empid, d, CAST(sum(dur) AS BIGINT) AS t, min(sec) AS first FROM kept GROUP BY empid, d),
wd AS (SELECT DISTINCT empid, d FROM kept WHERE isodow(d) <= 5),
idx AS (
  SELECT empid, d,
         (((d - DATE '1970-01-05') // 7) * 5 + (isodow(d) - 1)) - row_number() OVER (PARTITION BY empid ORDER BY d) AS isl
  FROM wd
),
runs AS (SELECT empid, isl, count(*) AS len, min(d) AS s, max(d) AS e FROM idx GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY empid ORDER BY len DESC, s) AS r FROM runs)
SELECT empid, CAST(len AS INTEGER) AS longest_streak, s AS streak_start, e AS streak_end FROM ranked WHERE r = 1

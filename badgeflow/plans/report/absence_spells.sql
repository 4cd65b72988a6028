-- Runs of missed weekdays within employment, weekends not breaking them.
WITH calendar AS (
  SELECT CAST(d AS DATE) AS d, row_number() OVER (ORDER BY d) AS n
  FROM generate_series(DATE '2016-10-01', DATE '2018-01-14', INTERVAL 1 DAY) t(d) WHERE isodow(d) < 6
),
attended AS (
  SELECT DISTINCT empId AS empid, CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d
  FROM office_sessions WHERE loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
missed AS (
  SELECT e.empid, c.d, c.n FROM employees e
  JOIN calendar c ON c.d >= e.joined_on AND (e.left_on IS NULL OR c.d <= e.left_on)
  ANTI JOIN attended a ON a.empid = e.empid AND a.d = c.d
),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY empid ORDER BY n) AS run FROM missed)
SELECT empid, min(d) AS first_day, max(d) AS last_day, count(*) AS days FROM runs GROUP BY empid, run

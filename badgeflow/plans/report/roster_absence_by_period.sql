-- Expected, attended and absent weekdays within employment for every window and roster employee.
WITH p AS (SELECT period_id, TRY_CAST(start_day AS DATE) AS s, TRY_CAST(end_day AS DATE) AS e FROM report_periods),
pdays AS (
  SELECT period_id, d FROM (
    SELECT period_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d FROM p WHERE e >= s
  ) WHERE isodow(d) <= 5
),
pcount AS (SELECT p.period_id, CAST(count(pdays.d) AS BIGINT) AS n FROM p LEFT JOIN pdays USING (period_id) GROUP BY p.period_id),
ed AS (
  SELECT DISTINCT empId AS empid, CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d
  FROM office_sessions WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
work AS (
  SELECT pdays.period_id, e.empid, pdays.d FROM pdays JOIN employees e
    ON pdays.d >= e.joined_on AND (e.left_on IS NULL OR pdays.d <= e.left_on)
),
agg AS (
  SELECT w.period_id, w.empid, count(*) AS expected_days, count(ed.d) AS attended_days
  FROM work w LEFT JOIN ed ON ed.empid = w.empid AND ed.d = w.d GROUP BY ALL
)
SELECT period_id, empid, CAST(expected_days AS BIGINT) AS expected_days, CAST(attended_days AS BIGINT) AS attended_days,
       CAST(expected_days - attended_days AS BIGINT) AS absent_days, attended_days / expected_days AS attendance_rate
FROM agg

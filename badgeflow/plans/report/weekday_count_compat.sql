-- The legacy count: one plus the weekdays from start up to but excluding end.
WITH p AS (SELECT period_id, TRY_CAST(start_day AS DATE) AS s, TRY_CAST(end_day AS DATE) AS e FROM report_periods),
before_end AS (
  SELECT period_id, d FROM (
    SELECT period_id, e, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d FROM p WHERE e >= s
  ) WHERE isodow(d) <= 5 AND d < e
)
SELECT p.period_id, CAST(1 + count(b.d) AS INTEGER) AS weekdays FROM p LEFT JOIN before_end b USING (period_id) GROUP BY p.period_id

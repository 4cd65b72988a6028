-- The legacy calendar: both ends rolled forward off weekends, start excluded, end included.
WITH p AS (SELECT period_id, TRY_CAST(start_day AS DATE) AS s, TRY_CAST(end_day AS DATE) AS e FROM report_periods),
r AS (
  SELECT period_id,
         CAST(s + CASE isodow(s) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS DATE) AS s2,
         CAST(e + CASE isodow(e) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS DATE) AS e2
  FROM p
)
SELECT period_id, d AS day FROM (
  SELECT period_id, CAST(unnest(generate_series(s2, e2, INTERVAL 1 DAY)) AS DATE) AS d, s2 FROM r WHERE e2 > s2
) WHERE isodow(d) <= 5 AND d > s2

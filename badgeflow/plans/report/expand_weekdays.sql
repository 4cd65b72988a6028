-- One row per weekday of each window.
WITH p AS (SELECT period_id, TRY_CAST(start_day AS DATE) AS s, TRY_CAST(end_day AS DATE) AS e FROM report_periods),
pdays AS (
  SELECT period_id, d FROM (
    SELECT period_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d FROM p WHERE e >= s
  ) WHERE isodow(d) <= 5
),
pcount AS (SELECT p.period_id, CAST(count(pdays.d) AS BIGINT) AS n FROM p LEFT JOIN pdays USING (period_id) GROUP BY p.period_id)
SELECT period_id, d AS day FROM pdays

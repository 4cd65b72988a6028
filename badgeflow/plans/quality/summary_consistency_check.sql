-- Distinct stored week and month rows whose total differs from the sum of their distinct day rows.
WITH r AS (SELECT DISTINCT empid, date, timeinoffice, firstlogintime, expectedtimeinoffice FROM office_summary),
days AS (
  SELECT empid, TRY_CAST(date AS DATE) AS d, firstlogintime AS t FROM r
  WHERE regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') AND TRY_CAST(date AS DATE) IS NOT NULL
),
credit AS (
  SELECT empid, strftime(d, '%Y-%m') || 'm ' || CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS VARCHAR) || 'w' AS date, t FROM days
  UNION ALL SELECT empid, strftime(d, '%Y-%m') || 'm', t FROM days
),
tot AS (SELECT empid, date, CAST(sum(t) AS BIGINT) AS day_total FROM credit GROUP BY ALL),
per AS (
  SELECT empid, date, firstlogintime AS stored_total FROM r
  WHERE regexp_matches(date, '^\d{4}-\d{2}m \d+w$') OR regexp_matches(date, '^\d{4}-\d{2}m$')
)
SELECT p.empid, p.date, p.stored_total, coalesce(t.day_total, 0) AS day_total, p.stored_total - coalesce(t.day_total, 0) AS difference
FROM per p LEFT JOIN tot t USING (empid, date)
WHERE p.stored_total <> coalesce(t.day_total, 0)

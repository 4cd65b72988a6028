-- Local login text and its parsed second of day.
WITH t AS (
  SELECT empId, loginTime + 19800 AS l FROM office_sessions WHERE loginTime IS NOT NULL
)
SELECT empId, strftime(make_timestamp(CAST(l * 1000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS text,
       CAST(l - 86400 * floor(l / 86400.0) AS INTEGER) AS second_of_day
FROM t

-- Rows with a login, tagged with local day, week key, month key and second of day.
WITH t AS (
  SELECT empId, loginTime, logoutTime,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS INTEGER) AS sec
  FROM office_sessions WHERE loginTime IS NOT NULL
)
SELECT empId, loginTime, logoutTime, d AS day, strftime(d, '%Y-%m') || 'm ' || CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS VARCHAR) || 'w' AS week_key, strftime(d, '%Y-%m') || 'm' AS month_key, sec AS second_of_day FROM t

-- Rows with a login, tagged with the legacy week-based week and month keys.
WITH t AS (
  SELECT empId, loginTime,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d
  FROM office_sessions WHERE loginTime IS NOT NULL
)
SELECT empId, loginTime, d AS day, CAST(year(d + CAST(6 - dayofweek(d) AS INTEGER)) AS VARCHAR) || '-' || lpad(CAST(month(d) AS VARCHAR), 2, '0') || 'm ' || CAST((dayofyear(d + CAST(6 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS VARCHAR) || 'w' AS week_key, CAST(year(d + CAST(6 - dayofweek(d) AS INTEGER)) AS VARCHAR) || '-' || lpad(CAST(month(d) AS VARCHAR), 2, '0') || 'm' AS month_key FROM t

-- Number of session rows flagged by each check.
WITH s AS (
  SELECT o.*, e.empid AS rid, logoutTime - loginTime AS len,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS lday,
         CAST(DATE '1970-01-01' + CAST(floor((logoutTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS oday,
         o.empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL AS ok
  FROM office_sessions o LEFT JOIN employees e ON o.empId = e.empid
), rep AS (
  SELECT coalesce(sum(c - 1), 0) AS n FROM (SELECT count(*) AS c FROM s WHERE ok GROUP BY empId, loginTime, logoutTime)
)
SELECT 'null_field' AS "check", CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS rows FROM s
UNION ALL SELECT 'negative', count(*) FILTER (WHERE ok AND len < 0) FROM s
UNION ALL SELECT 'zero_length', count(*) FILTER (WHERE ok AND len = 0) FROM s
UNION ALL SELECT 'over_24h', count(*) FILTER (WHERE ok AND len > 86400) FROM s
UNION ALL SELECT 'overnight', count(*) FILTER (WHERE ok AND len > 0 AND oday > lday) FROM s
UNION ALL SELECT 'weekend', count(*) FILTER (WHERE ok AND isodow(lday) >= 6) FROM s
UNION ALL SELECT 'unknown_employee', count(*) FILTER (WHERE ok AND rid IS NULL) FROM s
UNION ALL SELECT 'repeat', CAST(n AS BIGINT) FROM rep

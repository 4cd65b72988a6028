-- Days, seconds present and weekend seconds per employee and month, overlaps counted once.
WITH roster AS (SELECT DISTINCT empid FROM employees WHERE empid IS NOT NULL),
alike AS (
  SELECT ltrim(trim(empid, ' '), '0') AS text, min(empid) AS one FROM roster GROUP BY 1 HAVING count(*) = 1 AND text <> ''
),
-- Local wall-clock seconds; the office's zone has no daylight saving.
counted AS (
  SELECT DISTINCT coalesce(r.empid, a.one) AS empid, s.loginTime + 19800 AS a, s.logoutTime + 19800 AS b
  FROM office_sessions s
  LEFT JOIN roster r ON r.empid = s.empId
  LEFT JOIN alike a ON r.empid IS NULL AND a.text = ltrim(trim(s.empId, ' '), '0')
  WHERE s.logoutTime > s.loginTime AND s.logoutTime - s.loginTime <= 86400
),
known AS (SELECT * FROM counted WHERE empid IS NOT NULL),
-- Blocks of presence: a session that begins after all earlier ones have ended begins a new one.
flagged AS (
  SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY empid ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new
  FROM known
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY empid ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS block FROM flagged),
blocks AS (SELECT empid, min(a) AS a, max(b) AS b FROM numbered GROUP BY empid, block),
parts AS (
  SELECT empid, unnest(range(a // 86400, (b - 1) // 86400 + 1)) AS n, a, b FROM blocks
),
present AS (
  SELECT empid, DATE '1970-01-01' + CAST(n AS INTEGER) AS d, least(b, (n + 1) * 86400) - greatest(a, n * 86400) AS seconds FROM parts
),
logins AS (SELECT DISTINCT empid, DATE '1970-01-01' + CAST(a // 86400 AS INTEGER) AS d FROM known),
login_days AS (SELECT empid, strftime(d, '%Y-%m') || 'm' AS month, count(*) AS days FROM logins GROUP BY ALL)
SELECT p.empid, p.month, coalesce(l.days, 0) AS days, p.timeinoffice, p.weekendtime
FROM (
  SELECT empid, strftime(d, '%Y-%m') || 'm' AS month, CAST(sum(seconds) AS BIGINT) AS timeinoffice,
         CAST(coalesce(sum(seconds) FILTER (WHERE isodow(d) > 5), 0) AS BIGINT) AS weekendtime
  FROM present GROUP BY 1, 2
) p LEFT JOIN login_days l USING (empid, month)

-- Summary of employees with newly landed sessions over their whole history plus the new sessions.
WITH landed AS (
  SELECT empId, loginTime, logoutTime FROM (
    WITH lines AS (
      SELECT path, line_no, line, trim(line) AS t FROM landing_lines WHERE starts_with(path, 'inbox/sessions/')
    ),
    nx AS (
      SELECT *, min(CASE WHEN t = '}' THEN line_no END) OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nc
      FROM lines
    ),
    runs AS (SELECT path, line_no AS s, nc AS e FROM nx WHERE t = '{' AND nc IS NOT NULL),
    multi AS (
      SELECT r.path, r.s AS line_no, r.e AS last_no,
             string_agg(CASE WHEN l.line_no = r.e THEN '}' ELSE l.t END, chr(10) ORDER BY l.line_no) AS text
      FROM runs r JOIN lines l ON l.path = r.path AND l.line_no BETWEEN r.s AND r.e
      GROUP BY r.path, r.s, r.e
    ),
    cand AS (
      SELECT path, line_no, line_no AS last_no, t AS text FROM lines WHERE t <> ''
      UNION ALL SELECT * FROM multi
    ),
    valid AS (
      SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS j FROM cand
    )
    SELECT path, CAST(line_no AS INTEGER) AS line_no, json_extract_string(j, '$.empId') AS empId,
           CAST(json_extract(j, '$.loginTime') AS BIGINT) AS loginTime, CAST(json_extract(j, '$.logoutTime') AS BIGINT) AS logoutTime
    FROM valid
    WHERE j IS NOT NULL
      AND json_type(j, '$.empId') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
      AND json_type(j, '$.loginTime') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.logoutTime') IN ('BIGINT', 'UBIGINT')
  )
  UNION ALL
  SELECT empId, loginTime, logoutTime FROM (
    WITH l AS (
      SELECT path, line_no, line, string_split(line, ',') AS f FROM landing_lines
      WHERE starts_with(path, 'inbox/sessions_csv/') AND trim(line) <> ''
    )
    SELECT path, CAST(line_no AS INTEGER) AS line_no, trim(f[1]) AS empId, CAST(trim(f[2]) AS BIGINT) AS loginTime, CAST(trim(f[3]) AS BIGINT) AS logoutTime
    FROM l
    WHERE len(f) = 3 AND trim(f[1]) <> 'empid' AND trim(f[1]) <> ''
      AND regexp_full_match(trim(f[2]), '-?[0-9]+') AND regexp_full_match(trim(f[3]), '-?[0-9]+')
  )
),
combined AS (
  SELECT empId, loginTime, logoutTime FROM office_sessions WHERE empId IN (SELECT empId FROM landed WHERE empId IS NOT NULL)
  UNION ALL SELECT * FROM landed
),
kept AS (
  SELECT empId AS empid, logoutTime - loginTime AS dur,
         CAST(DATE '1970-01-01' + CAST(floor((loginTime + 19800) / 86400.0) AS INTEGER) AS DATE) AS d,
         CAST((loginTime + 19800) - 86400 * floor((loginTime + 19800) / 86400.0) AS BIGINT) AS sec
  FROM combined
  WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL
),
periods AS (
  SELECT empid, strftime(d, '%Y-%m-%d') AS date, CAST(sum(dur) AS BIGINT) AS tio, CAST(min(sec) AS BIGINT) AS flt FROM kept GROUP BY empid, d
  UNION ALL SELECT empid, strftime(d, '%Y-%m') || 'm ' || CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS VARCHAR) || 'w', CAST(sum(dur) AS BIGINT), 0 FROM kept GROUP BY ALL
  UNION ALL SELECT empid, strftime(d, '%Y-%m') || 'm', CAST(sum(dur) AS BIGINT), 0 FROM kept GROUP BY ALL
),
daily AS (SELECT empid, d, min(sec) AS first FROM kept GROUP BY empid, d),
arr AS (SELECT empid, list_sort(list(DISTINCT first) FILTER (WHERE first <> 0)) AS a FROM daily GROUP BY empid),
med AS (SELECT empid, CASE WHEN len(a) > 0 THEN CAST((a[(len(a) + 1) // 2] + a[len(a) // 2 + 1]) // 2 AS BIGINT) END AS m FROM arr),
new AS (SELECT p.empid, p.date, p.tio AS timeinoffice, p.flt AS firstlogintime, med.m AS expectedtimeinoffice FROM periods p JOIN med USING (empid))
SELECT * FROM new

-- Accepted JSON session records: one-line objects or '{' .. '}' runs with typed fields.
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

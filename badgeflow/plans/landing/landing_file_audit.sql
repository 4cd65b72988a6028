-- One row per landed file: kind, arrival, line count, accepted and rejected records, lag after the last logout.
WITH j_lines AS (
  SELECT path, line_no, line, trim(line) AS t FROM landing_lines WHERE starts_with(path, 'inbox/sessions/')
),
j_nx AS (
  SELECT *, min(CASE WHEN t = '}' THEN line_no END) OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nc
  FROM j_lines
),
j_runs AS (SELECT path, line_no AS s, nc AS e FROM j_nx WHERE t = '{' AND nc IS NOT NULL),
j_multi AS (
  SELECT r.path, r.s AS line_no, r.e AS last_no,
         string_agg(CASE WHEN l.line_no = r.e THEN '}' ELSE l.t END, chr(10) ORDER BY l.line_no) AS text
  FROM j_runs r JOIN j_lines l ON l.path = r.path AND l.line_no BETWEEN r.s AND r.e
  GROUP BY r.path, r.s, r.e
),
j_cand AS (
  SELECT path, line_no, line_no AS last_no, t AS text FROM j_lines WHERE t <> ''
  UNION ALL SELECT * FROM j_multi
),
j_valid AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS j FROM j_cand
),
j_acc AS (SELECT a.*, v.last_no FROM (SELECT path, CAST(line_no AS INTEGER) AS line_no, json_extract_string(j, '$.empId') AS empId,
       CAST(json_extract(j, '$.loginTime') AS BIGINT) AS loginTime, CAST(json_extract(j, '$.logoutTime') AS BIGINT) AS logoutTime
FROM j_valid
WHERE j IS NOT NULL
  AND json_type(j, '$.empId') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
  AND json_type(j, '$.loginTime') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.logoutTime') IN ('BIGINT', 'UBIGINT')
) a JOIN j_valid v USING (path, line_no) WHERE v.j IS NOT NULL AND v.last_no >= v.line_no),
s_lines AS (
  SELECT path, line_no, line, trim(line) AS t FROM landing_lines WHERE starts_with(path, 'inbox/summary/')
),
s_nx AS (
  SELECT *, min(CASE WHEN t IN ('}', '},') THEN line_no END) OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nc
  FROM s_lines
),
s_runs AS (SELECT path, line_no AS s, nc AS e FROM s_nx WHERE t = '{' AND nc IS NOT NULL),
s_multi AS (
  SELECT r.path, r.s AS line_no, r.e AS last_no,
         string_agg(CASE WHEN l.line_no = r.e THEN '}' ELSE l.t END, chr(10) ORDER BY l.line_no) AS text
  FROM s_runs r JOIN s_lines l ON l.path = r.path AND l.line_no BETWEEN r.s AND r.e
  GROUP BY r.path, r.s, r.e
),
s_cand AS (
  SELECT path, line_no, line_no AS last_no, t AS text FROM s_lines WHERE t <> ''
  UNION ALL SELECT * FROM s_multi
),
s_valid AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS j FROM s_cand
),
s_acc AS (SELECT a.*, v.last_no FROM (SELECT path, CAST(line_no AS INTEGER) AS line_no, json_extract_string(j, '$.empid') AS empid, json_extract_string(j, '$.date') AS date,
       CAST(json_extract(j, '$.firstlogintime') AS BIGINT) AS timeinoffice, CAST(json_extract(j, '$.timeinoffice') AS BIGINT) AS firstlogintime,
       CAST(json_extract(j, '$.expectedtimeinoffice') AS BIGINT) AS expectedtimeinoffice
FROM s_valid
WHERE j IS NOT NULL
  AND json_type(j, '$.empid') IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND json_type(j, '$.date') = 'VARCHAR'
  AND json_type(j, '$.timeinoffice') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.firstlogintime') IN ('BIGINT', 'UBIGINT')
  AND json_type(j, '$.expectedtimeinoffice') IN ('BIGINT', 'UBIGINT')
) a JOIN s_valid v USING (path, line_no) WHERE v.j IS NOT NULL),
csv AS (
  SELECT path, line_no, string_split(line, ',') AS f FROM landing_lines
  WHERE starts_with(path, 'inbox/sessions_csv/') AND trim(line) <> ''
),
csv_j AS (
  SELECT path, line_no, trim(f[1]) <> 'empid' AS counted,
         len(f) = 3 AND trim(f[1]) <> '' AND regexp_full_match(trim(f[2]), '-?[0-9]+') AND regexp_full_match(trim(f[3]), '-?[0-9]+') AS ok,
         TRY_CAST(trim(f[3]) AS BIGINT) AS logout
  FROM csv
),
acc_json AS (SELECT DISTINCT path, line_no, last_no, logoutTime FROM j_acc),
acc_sum AS (SELECT DISTINCT path, line_no, last_no FROM s_acc),
covered AS (
  SELECT DISTINCT path, unnest(range(line_no, last_no + 1)) AS line_no FROM acc_json
  UNION SELECT DISTINCT path, unnest(range(line_no, last_no + 1)) FROM acc_sum
),
rej_json AS (
  SELECT l.path, count(*) AS n FROM landing_lines l
  WHERE (starts_with(l.path, 'inbox/sessions/') OR starts_with(l.path, 'inbox/summary/')) AND trim(l.line) <> ''
    AND NOT EXISTS (SELECT 1 FROM covered c WHERE c.path = l.path AND c.line_no = l.line_no)
  GROUP BY l.path
),
acc AS (
  SELECT path, count(*) AS n, max(logoutTime) AS last_logout FROM acc_json GROUP BY path
  UNION ALL SELECT path, count(*), NULL FROM acc_sum GROUP BY path
  UNION ALL SELECT path, count(*), max(logout) FROM csv_j WHERE counted AND ok GROUP BY path
),
rej AS (
  SELECT path, n FROM rej_json
  UNION ALL SELECT path, count(*) FROM csv_j WHERE counted AND NOT ok GROUP BY path
),
files AS (SELECT path, min(received_at) AS received_at, count(*) AS lines FROM landing_lines GROUP BY path)
SELECT f.path,
       CASE WHEN starts_with(f.path, 'inbox/sessions_csv/') THEN 'csv' WHEN starts_with(f.path, 'inbox/sessions/') THEN 'json'
            WHEN starts_with(f.path, 'inbox/summary/') THEN 'summary' END AS kind,
       CAST(f.received_at AS TIMESTAMP) AS received_at, f.lines,
       CAST(coalesce((SELECT sum(n) FROM acc WHERE acc.path = f.path), 0) AS BIGINT) AS accepted,
       CAST(coalesce((SELECT sum(n) FROM rej WHERE rej.path = f.path), 0) AS BIGINT) AS rejected,
       (SELECT max(last_logout) FROM acc WHERE acc.path = f.path) AS last_logout,
       CAST(epoch(f.received_at) AS BIGINT) - (SELECT max(last_logout) FROM acc WHERE acc.path = f.path) AS lag_seconds
FROM files f

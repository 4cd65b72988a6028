-- Accepted CSV session lines: three fields, a non-empty id and two integers.
WITH l AS (
  SELECT path, line_no, line, string_split(line, ',') AS f FROM landing_lines
  WHERE starts_with(path, 'inbox/sessions_csv/') AND trim(line) <> ''
)
SELECT path, CAST(line_no AS INTEGER) AS line_no, trim(f[1]) AS empId, CAST(trim(f[2]) AS BIGINT) AS loginTime, CAST(trim(f[3]) AS BIGINT) AS logoutTime
FROM l
WHERE len(f) = 3 AND trim(f[1]) <> 'empid' AND trim(f[1]) <> ''
  AND regexp_full_match(trim(f[2]), '-?[0-9]+') AND regexp_full_match(trim(f[3]), '-?[0-9]+')

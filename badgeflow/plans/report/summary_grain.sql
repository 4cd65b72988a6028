-- Grain of each stored row from the shape of its period key.
SELECT empid, date, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN 'day' WHEN regexp_matches(date, '^\d{4}-\d{2}m \d+w$') THEN 'week' WHEN regexp_matches(date, '^\d{4}-\d{2}m$') THEN 'month' END AS grain FROM office_summary

-- 12 weekdays in 2016-10-20..2016-11-04 minus the distinct weekdays attended in it.
WITH g AS (SELECT empid, date, firstlogintime AS dur, TRY_CAST(date AS DATE) AS dd, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN 'day' WHEN regexp_matches(date, '^\d{4}-\d{2}m \d+w$') THEN 'week' WHEN regexp_matches(date, '^\d{4}-\d{2}m$') THEN 'month' END AS grain FROM office_summary)
SELECT empid, CAST(12 - count(DISTINCT dd) FILTER (WHERE grain = 'day' AND dd BETWEEN DATE '2016-10-20' AND DATE '2016-11-04' AND isodow(dd) <= 5) AS BIGINT) AS empabsent
FROM g WHERE grain = 'day' GROUP BY empid

-- Mean stored duration over month rows.
WITH g AS (SELECT empid, date, firstlogintime AS dur, TRY_CAST(date AS DATE) AS dd, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN 'day' WHEN regexp_matches(date, '^\d{4}-\d{2}m \d+w$') THEN 'week' WHEN regexp_matches(date, '^\d{4}-\d{2}m$') THEN 'month' END AS grain FROM office_summary)
SELECT empid, avg(dur) AS averagetimepermonth FROM g WHERE grain = 'month' GROUP BY empid

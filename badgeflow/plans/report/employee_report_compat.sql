-- The legacy report: 12 minus all day rows, averages of the stored timeinoffice swapped.
WITH g AS (
  SELECT empid, timeinoffice AS t,
         CASE WHEN date LIKE '%-%-%' THEN 'day' WHEN regexp_matches(date, '^\d{4}-\d{2}m \d+w$') THEN 'week'
              WHEN regexp_matches(date, '^\d{4}-\d{2}m$') THEN 'month' END AS grain
  FROM office_summary
), st AS (
  SELECT empid,
         count(*) FILTER (WHERE grain = 'day') AS dr,
         count(*) FILTER (WHERE grain = 'week') AS wr,
         count(*) FILTER (WHERE grain = 'month') AS mr,
         avg(t) FILTER (WHERE grain = 'week') AS aw,
         avg(t) FILTER (WHERE grain = 'month') AS am
  FROM g GROUP BY empid
)
SELECT empid, CAST(12 - dr AS BIGINT) AS empabsent, am AS averagetimeperweek, aw AS averagetimepermonth
FROM st WHERE dr > 0 AND wr > 0 AND mr > 0

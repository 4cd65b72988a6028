-- The stored summary worked out anew from one row per employee and day.
WITH days AS (
  SELECT empid, TRY_CAST(date AS DATE) AS d, firstlogintime AS total, timeinoffice AS first
  FROM office_summary WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY empid, date ORDER BY total DESC, first) = 1
),
arrivals AS (SELECT DISTINCT empid, first FROM days WHERE first <> 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY empid ORDER BY first) AS r, count(*) OVER (PARTITION BY empid) AS n FROM arrivals
),
expected AS (SELECT empid, CAST(sum(first) // count(*) AS BIGINT) AS e FROM ranked WHERE r IN ((n + 1) // 2, n // 2 + 1) GROUP BY empid),
periods AS (
  SELECT empid, strftime(d, '%Y-%m-%d') AS date, total, first FROM days
  UNION ALL
  SELECT empid, strftime(d, '%Y-%m') || 'm ' || ((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1) || 'w', sum(total), 0 FROM days GROUP BY 1, 2
  UNION ALL
  SELECT empid, strftime(d, '%Y-%m') || 'm', sum(total), 0 FROM days GROUP BY 1, 2
)
SELECT empid, date, CAST(total AS BIGINT) AS timeinoffice, CAST(first AS BIGINT) AS firstlogintime, e AS expectedtimeinoffice
FROM periods LEFT JOIN expected USING (empid)

-- Employees whose stored typical arrival takes more than one value.
SELECT empid, count(DISTINCT expectedtimeinoffice) AS "values", min(expectedtimeinoffice) AS lowest, max(expectedtimeinoffice) AS highest
FROM office_summary WHERE expectedtimeinoffice IS NOT NULL GROUP BY empid HAVING count(DISTINCT expectedtimeinoffice) > 1

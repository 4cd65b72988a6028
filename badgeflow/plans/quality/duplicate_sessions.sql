-- Rows delivered at least twice, nulls matching nulls.
SELECT empId, loginTime, logoutTime, count(*) AS copies FROM office_sessions GROUP BY ALL HAVING count(*) >= 2

-- Each session row with the first failed check, or null.
SELECT s.empId, s.loginTime, s.logoutTime,
       CASE WHEN s.empId IS NULL OR s.loginTime IS NULL OR s.logoutTime IS NULL THEN 'missing_field'
            WHEN s.logoutTime < s.loginTime THEN 'negative_duration'
            WHEN e.empid IS NULL THEN 'unknown_employee' END AS reason
FROM office_sessions s LEFT JOIN employees e ON s.empId = e.empid

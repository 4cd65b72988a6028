-- Complete session rows, repeats included (what the CSV export reads back).
SELECT empId, loginTime, logoutTime FROM office_sessions
WHERE empId IS NOT NULL AND loginTime IS NOT NULL AND logoutTime IS NOT NULL

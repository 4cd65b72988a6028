-- Every row with its length in seconds.
SELECT empId, loginTime, logoutTime, logoutTime - loginTime AS duration FROM office_sessions

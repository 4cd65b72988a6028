-- Stored rows with the legacy exchange of the two middle columns undone.
SELECT empid, date, firstlogintime AS timeinoffice, timeinoffice AS firstlogintime, expectedtimeinoffice FROM office_summary

"""Attendance analytics on Spark: sessions to summaries, reports, checks and streams."""

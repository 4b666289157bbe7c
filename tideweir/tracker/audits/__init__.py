"""Audits of load activity, missed records and the data quality of stored tables."""

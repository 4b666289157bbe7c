"""Data sources: REST source specifications, fetching and response logs."""

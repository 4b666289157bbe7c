"""Table storage: Parquet datasets, catalog tables, exports and object stores."""

"""Load and merge jobs that write to the dataset's raw tables."""

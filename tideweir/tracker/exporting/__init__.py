"""Jobs that publish the dataset to consumers as full exports, change feeds and catalog tables."""

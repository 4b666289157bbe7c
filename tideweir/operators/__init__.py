"""Generic DataFrame transformations, independent of any specific API or table."""

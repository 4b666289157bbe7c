"""Validation, schema inference and normalization of landed JSON records into tables."""

"""Data marts built from the raw tables for downstream consumers."""

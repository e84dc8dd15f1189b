"""Readers for Parquet tables and CSV source files, and mappings from each feed to the raw tables."""

"""Data quality: checks on raw and built tables, row count reconciliation, freshness and profiling."""

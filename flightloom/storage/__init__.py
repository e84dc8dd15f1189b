"""Storage layer: Parquet tables with atomic commits, small-file utilities and shared scratch space."""

"""Flight-operations analytics on Apache Spark: ingestion, a star schema, data quality and delay models."""

__version__ = "0.1.0"

"""Generic DataFrame operators not built into Spark. They take column names and contain no flight-specific logic."""

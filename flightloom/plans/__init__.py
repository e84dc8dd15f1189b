"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

They connect the models, checks and jobs to the tables and contain no business logic. Queries that write data
use a new directory under `spark.checkpoint.dir`. The `sql` subpackage holds reference implementations in plain SQL.

They assume that `raw_flights` rows with the same `flight_id` and `loaded_at` are exact duplicates.
"""

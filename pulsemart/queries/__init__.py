"""Named queries: each takes a SparkSession and a data directory, and returns a DataFrame.

Queries run the library's operators and jobs with the settings in ``inputs``. Any tables they write
go to a new scratch directory under ``spark.checkpoint.dir``. Each module has a matching ``_sql``
module with DuckDB reference queries, and the tests compare the results of the two.
"""

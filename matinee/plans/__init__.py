"""Named warehouse queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``; call the jobs directly
to set the output path. Where a query can be expressed in SQL, the matching ``<module>_sql`` module
provides a brute-force DuckDB reference implementation that the tests compare it against.
"""

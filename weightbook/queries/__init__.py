"""Entry points for all jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables of ``weightbook.sources.inputs``. Queries that write use a new
directory and database under ``spark.checkpoint.dir``, then read back and return the output. The
``sql`` directory contains equivalent DuckDB queries, which the tests use as a reference.
"""

"""Predefined jobs. Each takes a SparkSession and the service's data directory and returns a DataFrame.

Jobs that persist state also take ``work_dir``. Pass the same directory again to resume an interrupted
run; if it is omitted, the job uses a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB reference queries, which the tests compare the jobs against.
"""

"""Batch queries over a directory of tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files take
an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. Each ``*_sql``
module provides DuckDB reference queries for its PySpark counterpart; tests compare their results.
"""

"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules contain DuckDB reference queries that the tests compare job results against.
"""

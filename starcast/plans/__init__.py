"""Batch jobs.

Most jobs take ``(spark, data_dir)`` and return their result. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A job module's
companion ``*_sql`` module holds equivalent DuckDB queries that the tests use as a reference.
"""

"""Batch jobs over the stored log table and the topic history.

Every public job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
input tables as ``<name>.parquet``, and returns a DataFrame.
"""

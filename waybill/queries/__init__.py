"""Entry points for running every job and report against a directory of Parquet tables.

A query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job
write its outputs to a new directory under ``spark.checkpoint.dir``. For jobs that read CSV files
or a stream, the input rows are converted to that format first.
"""

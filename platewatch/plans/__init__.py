"""Batch jobs.

Each job is a function that takes a Spark session and its input and output directories. A companion function
taking ``(spark, data_dir)`` runs the job on the raw feeds, writes to a scratch directory and returns the result.
"""

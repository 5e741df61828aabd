"""Runnable jobs: each composes operators over a folder of input tables.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with sensible defaults, reads
the tables it needs with their declared schemas, writes its outputs under a run folder in the
session's shared checkpoint location, and returns the job's main result as a DataFrame.
"""

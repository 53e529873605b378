"""Runnable jobs: read the input tables of a data folder, run operators, write outputs.

Each public job takes ``(spark, data_dir)`` plus keyword parameters and returns
the result DataFrame.
"""

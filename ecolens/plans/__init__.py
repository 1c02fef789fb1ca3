"""Whole jobs: each reads a table folder and returns its result DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds one Parquet folder per
table (``<root>/repo_events.parquet`` and so on); the remaining keyword
arguments are the job's parameters, with the defaults a data team uses.
"""

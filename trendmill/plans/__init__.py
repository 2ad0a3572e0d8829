"""Whole jobs: each reads the tables under a folder and returns a DataFrame.

Every job has the signature ``job(spark, root, **parameters)`` where ``root`` is
the folder holding ``feeds.parquet``, ``feed_items.parquet`` and the other
tables. Jobs return lazy DataFrames unless they must write a table first.
"""

"""Clickstream session analytics on Spark.

The library rolls raw user actions up into sessions, joins them to user
profiles, selects segments described by analysis tasks and reports how the
selected sessions spread over duration and step-count buckets.  Every
operator is a function from DataFrames to DataFrames built from Spark's own
column functions, so Catalyst can push filters into the scans, prune columns
and plan the shuffles.  The caller owns the SparkSession.
"""

__version__ = "0.1.0"

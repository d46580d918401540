"""careflow: clinic scheduling and care-operations analytics on Spark.

Every job is a function from DataFrames to DataFrames, built with the
DataFrame API so that Catalyst plans the joins, shuffles and scans.  The
``plans`` package binds those functions to tables stored as Parquet folders.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

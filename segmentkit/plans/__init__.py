"""Jobs: each binds operators to the source tables found in a data folder.

A job takes a SparkSession and the folder holding the Parquet sources and returns a
DataFrame; jobs that persist state write under the session's checkpoint folder.
"""

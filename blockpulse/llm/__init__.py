"""Operators that turn raw text tables into training data.

Each module holds one operator with its own general interface, and a query
that applies it to a folder of tables.  Text tables are ordinary DataFrames:
the operators run their per-text arithmetic inside Arrow batches and leave
partitioning, joins and aggregation to Spark.
"""

"""blockpulse: ledger-feed and account-fraud analytics on Apache Spark.

The library turns captured server-sent-event (SSE) feeds of a public ledger
(block heads and mined transactions) into typed tables, joins transactions to
their blocks, keeps exact per-block value totals and publishes them as
changelogs.  It also runs a per-account fraud rule (a tiny payment directly
followed by a large one before a one-minute timer fires) in batch and as a
Structured Streaming job.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans it and it runs distributed.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

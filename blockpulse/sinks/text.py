"""Changelog and printed-line outputs.

A changelog is written once as Parquet (the typed rows) and its ``line``
column is then written as plain text from that stored copy, so the plan that
produced it runs once.  Each task writes its own files; nothing is gathered
on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS = "rows"
LINES = "lines"


def write_changelog(spark: SparkSession, log: DataFrame, out_dir: str, line: str = "line") -> DataFrame:
    """Write ``log`` to ``out_dir/rows`` (Parquet) and ``out_dir/lines`` (text); return the rows."""
    rows_path = f"{out_dir}/{ROWS}"
    log.write.mode("overwrite").parquet(rows_path)
    stored = spark.read.parquet(rows_path)
    stored.select(F.col(line).alias("value")).write.mode("overwrite").text(f"{out_dir}/{LINES}")
    return stored

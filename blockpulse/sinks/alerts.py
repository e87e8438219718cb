"""The alert table: fraud alerts merged on seq so every alert appears once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockpulse.sinks.snapshots import SnapshotTable

ALERTS = "alerts"
ALERT_SCHEMA = "account_id bigint, seq bigint, ts timestamp, amount double"


class AlertTable:
    """Alerts keyed by seq, kept as versioned snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.snapshots = SnapshotTable(spark, path)

    def current(self) -> DataFrame:
        table = self.snapshots.read(ALERTS)
        return table if table is not None else self.spark.createDataFrame([], ALERT_SCHEMA)

    def merge(self, covered: DataFrame, alerts: DataFrame) -> int:
        """Upsert ``alerts`` on seq; drop stored alerts of covered seqs that are no longer raised.

        ``covered`` holds the transactions the run saw (a ``seq`` column).
        """
        stored = self.current()
        # The table is small beside the transactions, so they are cut down to its seqs first.
        # Only the table is held in memory for it; the transactions are not sorted.
        seen = covered.select("seq").join(stored.select("seq").hint("shuffle_hash"), "seq", "left_semi")
        kept = stored.join(seen, "seq", "left_anti")
        merged = kept.select("account_id", "seq", "ts", "amount").unionByName(
            alerts.select("account_id", "seq", "ts", "amount")
        )
        return self.snapshots.commit({ALERTS: merged.dropDuplicates(["seq"])})

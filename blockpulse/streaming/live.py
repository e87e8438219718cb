"""The ledger job as it runs in production: started once, until it is told to stop.

Feed reads land in a folder while the job runs.  Two queries follow them and
publish after every micro-batch:

* totals: joins transactions to block heads without a time bound, adds the pairs
  to the exact total per block number and appends the totals' changelog;
* counts: counts accepted transactions per window of the engine's clock.

Everything published lies under the job's output folder, so readers need no access
to the running job.  A stop first finishes what has landed; a job started again on
the same folder goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockpulse.functions.values import VALUE_TYPE
from blockpulse.operators import ledger
from blockpulse.streaming.common import read_batches, start, write_batch
from blockpulse.streaming.ledger import accepted_streams, fold_batch, read_totals

WINDOW = "16 seconds"


class LiveLedger:
    """A running ledger job; it starts when it is created."""

    def __init__(self, spark: SparkSession, folder: str, out_dir: str, every: str = "1 second", window: str = WINDOW):
        self.spark, self.out_dir = spark, out_dir
        heads, txns = accepted_streams(spark, folder)
        checkpoints = f"{out_dir}/_checkpoints"
        # The join keeps every row for good, so it keeps only what the totals need.
        pairs = ledger.txn_block_join(txns, heads).select("number", "value")
        self.queries = [
            start(pairs, f"{checkpoints}/totals", batch_fn=self._publish_pairs, every=every),
            start(ledger.proctime_tumbling_count(txns, window), f"{checkpoints}/counts", batch_fn=self._publish_counts, output_mode="update", every=every),
        ]

    def _publish_pairs(self, pairs: DataFrame, batch_id: int) -> None:
        pairs = pairs.persist()  # read twice, and the join behind it must only run once
        fold_batch(self.spark, pairs, f"{self.out_dir}/totals_state", f"{self.out_dir}/total_changelog", batch_id)
        write_batch(pairs.agg(F.count(F.lit(1)).alias("pairs")), f"{self.out_dir}/pair_counts", batch_id)
        pairs.unpersist()

    def _publish_counts(self, counts: DataFrame, batch_id: int) -> None:
        write_batch(counts, f"{self.out_dir}/windows", batch_id)

    def catch_up(self) -> None:
        """Wait until everything that has landed by now is published; raises if a query failed."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Finish what has landed, then end the job."""
        try:
            self.catch_up()
        finally:
            for query in self.queries:
                query.stop()


def window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted transactions per clock-time window, as published so far."""
    written = read_batches(spark, f"{out_dir}/windows", "window_start timestamp, window_end timestamp, txn_count bigint")
    return written.groupBy("window_start", "window_end").agg(F.max_by("txn_count", "batch_id").alias("txn_count"))


def block_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Exact total per block number, as published so far."""
    return read_totals(spark, f"{out_dir}/totals_state")


def published_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row ``(txn_count, join_rows, total_value)`` over everything published so far."""

    def total(rows: DataFrame, column: str, kind: str) -> DataFrame:
        return rows.agg(F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias("total"))

    counted = total(window_counts(spark, out_dir), "txn_count", "bigint")
    pairs = total(read_batches(spark, f"{out_dir}/pair_counts", "pairs bigint"), "pairs", "bigint")
    value = total(block_totals(spark, out_dir), "total_value", VALUE_TYPE)
    return counted.select(F.col("total").alias("txn_count"), pairs.scalar().alias("join_rows"), value.scalar().alias("total_value"))

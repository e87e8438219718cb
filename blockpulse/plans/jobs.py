"""Whole jobs: the ledger job over captured feeds, and the job that squares a sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockpulse.functions.values import VALUE_TYPE
from blockpulse.operators import decode, feeds, ledger
from blockpulse.plans import ledger as ledger_plans
from blockpulse.session import configure, fresh_dir, table_path
from blockpulse.sinks import text as text_sink
from blockpulse.sources import read_sequence


def ledger_analytics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frame, decode, join and total both feeds, writing every output under ``out_dir``.

    * ``heads`` and ``txns``: every event of each feed, decoded once and
      written once, partitioned by ``outcome``; the ``outcome=accepted``
      partitions are the typed tables.
    * ``rejects``: raw payload (or whole event when oversize) and reason of
      every rejected event of both feeds; a transaction whose value is not 1
      to 38 digits is rejected as ``bad_value``.
    * ``join_changelog`` and ``total_changelog``: rows and printed lines.

    Returns the per-number totals, folded from the written total changelog.
    """
    configure(spark)
    out = out_dir or fresh_dir(spark, "ledger_analytics")
    head_frames = ledger_plans.head_frames(spark, tables_dir)
    txn_frames = ledger_plans.txn_frames(spark, tables_dir)
    stored = {}
    for frames, feed, sink in ((head_frames, feeds.HEAD_FEED, "heads"), (txn_frames, feeds.TXN_FEED, "txns")):
        classified = decode.classify_events(frames, feed)
        classified.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/{sink}")
        # The schema is given, so an output without rows (no partitions) still reads.
        stored[sink] = spark.read.schema(classified.schema).parquet(f"{out}/{sink}")
    heads_all, txns_all = stored["heads"], stored["txns"]
    reject_cols = list(decode.REJECT_COLUMNS)
    rejects = (
        heads_all.where(F.col("outcome") == decode.REJECTED)
        .select(*reject_cols)
        .unionByName(txns_all.where(F.col("outcome") == decode.REJECTED).select(*reject_cols))
    )
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")

    heads = heads_all.where(F.col("outcome") == decode.ACCEPTED).select(*decode.HEAD_COLUMNS)
    txns = txns_all.where(F.col("outcome") == decode.ACCEPTED).select(*decode.TXN_COLUMNS)
    text_sink.write_changelog(spark, ledger.join_changelog(txns, heads), f"{out}/join_changelog")
    totals_log = text_sink.write_changelog(spark, ledger.block_value_changelog(txns, heads), f"{out}/total_changelog")
    return ledger.fold_changelog(totals_log)


def count_squares(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Square every number of ``sequence_values`` and write a line ``Count: <square>`` for each.

    Returns the rows with their lines, as written under ``out_dir``.  The squares
    of all 64-bit numbers fit 38 digits.
    """
    out = out_dir or fresh_dir(spark, "count_squares")
    exact = F.col("value").cast("decimal(19,0)")
    squares = read_sequence(configure(spark), table_path(tables_dir, "sequence_values")).withColumn("square", (exact * exact).cast(VALUE_TYPE))
    return text_sink.write_changelog(spark, squares.withColumn("line", F.concat(F.lit("Count: "), F.col("square").cast("string"))), out)

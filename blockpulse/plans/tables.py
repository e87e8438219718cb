"""Keyed tables refreshed incrementally as new captured reads land.

Each merge takes a set of new feed reads (a round) and skips reads the table
has already absorbed (tracked by ``(feed, chunk_id)``, so repeating a round
changes nothing).  Rounds may arrive in any order; the result equals one
round over all reads.

All tables append each round as a per-key delta and fold base plus deltas on
read (:mod:`blockpulse.sinks.merge_on_read`), so a merge writes no more than the
round brings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockpulse.functions.values import VALUE_TYPE, is_valid_value
from blockpulse.operators import decode
from blockpulse.session import configure, materialize
from blockpulse.sinks.merge_on_read import MergeOnReadTable

READS = "reads"
ROWS = "rows"
TXN_STATE = "txn_sums"
HEAD_STATE = "head_counts"
TOTALS = "totals"


def _order() -> F.Column:
    """Earliest-delivery order of a stored row."""
    return F.struct("first_received_at", "first_chunk_id", "first_event_no")


def _new_reads(table: MergeOnReadTable, frames: DataFrame, feed: str) -> DataFrame:
    """Reads of ``frames`` that the table has not absorbed yet."""
    seen = table.stacked(READS)
    if seen is None:
        return frames
    return frames.join(seen.where(F.col("feed") == feed).select("chunk_id"), "chunk_id", "left_anti")


def _delivery_summary(rows: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    first = F.min_by(
        F.struct(*fields, F.col("chunk_id").alias("first_chunk_id"), F.col("event_no").alias("first_event_no")),
        F.struct("received_at", "chunk_id", "event_no"),
    )
    return rows.groupBy(*keys).agg(
        first.alias("_f"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(
        *keys,
        *[F.col(f"_f.{c}").alias(c) for c in fields],
        "first_received_at",
        "last_received_at",
        "deliveries",
        F.col("_f.first_chunk_id").alias("first_chunk_id"),
        F.col("_f.first_event_no").alias("first_event_no"),
    )


def _fold(state: DataFrame | None, delta: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    both = delta if state is None else state.unionByName(delta)
    return both.groupBy(*keys).agg(
        F.min_by(F.struct(*fields), _order()).alias("_f"),
        F.min_by(F.struct("first_chunk_id", "first_event_no"), _order()).alias("_o"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("deliveries").alias("deliveries"),
    ).select(
        *keys,
        *[F.col(f"_f.{c}").alias(c) for c in fields],
        "first_received_at",
        "last_received_at",
        "deliveries",
        "_o.first_chunk_id",
        "_o.first_event_no",
    )


TXN_KEYS = ["hash", "block_hash"]
TXN_FIELDS = ["from_address", "to_address", "value"]
HEAD_KEYS = ["hash"]
HEAD_FIELDS = ["number", "miner", "parent_hash"]
TXN_TABLE_SCHEMA = (
    "hash string, block_hash string, from_address string, to_address string, value string, "
    "first_received_at timestamp, last_received_at timestamp, deliveries bigint"
)
HEAD_TABLE_SCHEMA = (
    "hash string, number bigint, miner string, parent_hash string, first_received_at timestamp, deliveries bigint"
)


COMPACT_EVERY = 8


def _keyed_table(
    spark: SparkSession, table_dir: str, keys: list[str], fields: list[str], compact_every: int = COMPACT_EVERY
) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        table_dir,
        {ROWS: lambda rows: _fold(None, rows, keys, fields), READS: lambda reads: reads.distinct()},
        compact_every,
    )


def _merge_round(
    spark: SparkSession,
    table_dir: str,
    frames: DataFrame,
    feed: str,
    keys: list[str],
    fields: list[str],
    decoder,
    compact_every: int,
) -> None:
    table = _keyed_table(configure(spark), table_dir, keys, fields, compact_every)
    new = _new_reads(table, frames, feed)
    if new.limit(1).count() == 0:
        return
    delta = _delivery_summary(decoder(new), keys, fields)
    table.append({ROWS: delta, READS: new.select(F.lit(feed).alias("feed"), "chunk_id").distinct()})


def merge_txn_round(
    spark: SparkSession, table_dir: str, txn_frames: DataFrame, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Merge one round of transaction reads into the table keyed by ``(hash, block_hash)``.

    The round is appended as a delta of its own reads only; reads already
    absorbed are skipped, so repeating a round changes nothing.
    """
    _merge_round(spark, table_dir, txn_frames, "txn", TXN_KEYS, TXN_FIELDS, decode.decode_transactions, compact_every)
    return transaction_table(spark, table_dir)


def transaction_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current transaction table, folded from its base and deltas."""
    rows = _keyed_table(spark, table_dir, TXN_KEYS, TXN_FIELDS).current(ROWS)
    if rows is None:
        return spark.createDataFrame([], TXN_TABLE_SCHEMA)
    return rows.select(*TXN_KEYS, *TXN_FIELDS, "first_received_at", "last_received_at", "deliveries")


def merge_head_round(
    spark: SparkSession, table_dir: str, head_frames: DataFrame, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Merge one round of block-head reads into the table keyed by ``hash``."""
    _merge_round(spark, table_dir, head_frames, "head", HEAD_KEYS, HEAD_FIELDS, decode.decode_block_heads, compact_every)
    return head_table(spark, table_dir)


def head_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current block-head table, folded from its base and deltas."""
    rows = _keyed_table(spark, table_dir, HEAD_KEYS, HEAD_FIELDS).current(ROWS)
    if rows is None:
        return spark.createDataFrame([], HEAD_TABLE_SCHEMA)
    return rows.select("hash", "number", "miner", "parent_hash", "first_received_at", "deliveries")


def _totals_table(spark: SparkSession, table_dir: str, compact_every: int) -> MergeOnReadTable:
    def summed(keys: list[str], value: str, kind: str) -> Callable[[DataFrame], DataFrame]:
        return lambda rows: rows.groupBy(*keys).agg(F.sum(value).cast(kind).alias(value))

    folds = {
        READS: lambda reads: reads.distinct(),
        TXN_STATE: summed(["block_hash"], "value_sum", VALUE_TYPE),
        HEAD_STATE: summed(["block_hash", "number"], "head_rows", "bigint"),
        TOTALS: summed(["number"], "total_value", VALUE_TYPE),
    }
    return MergeOnReadTable(spark, table_dir, folds, compact_every)


def merge_totals_increment(
    spark: SparkSession,
    table_dir: str,
    head_frames: DataFrame,
    txn_frames: DataFrame,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Add an increment of both feeds to the per-number totals table.

    The table keeps the value sum per block hash and the head deliveries per
    block, so a later increment may bring the join partner of any earlier row.
    An increment adds the new transactions joined to all heads and the earlier
    transactions joined to the new heads; only these differences are written.
    """
    table = _totals_table(configure(spark), table_dir, compact_every)
    new_heads, new_txns = _new_reads(table, head_frames, "head"), _new_reads(table, txn_frames, "txn")
    reads = new_heads.select(F.lit("head").alias("feed"), "chunk_id").unionByName(
        new_txns.select(F.lit("txn").alias("feed"), "chunk_id")
    )
    if not reads.isEmpty():
        sums = decode.decode_transactions(new_txns).where(is_valid_value(F.col("value"))).groupBy("block_hash").agg(
            F.sum(F.col("value").cast(VALUE_TYPE)).cast(VALUE_TYPE).alias("value_sum")
        )
        counts = decode.decode_block_heads(new_heads).groupBy(F.col("hash").alias("block_hash"), "number").agg(
            F.count(F.lit(1)).alias("head_rows")
        )
        # Each is stored and joined; written once, the reads are decoded once.
        sums, counts = materialize(spark, sums, "new_sums"), materialize(spark, counts, "new_heads")
        old_sums, old_counts = table.stacked(TXN_STATE), table.stacked(HEAD_STATE)
        pairs = sums.join(counts if old_counts is None else old_counts.unionByName(counts), "block_hash")
        if old_sums is not None:
            pairs = pairs.unionByName(old_sums.join(counts, "block_hash"))
        totals = pairs.groupBy("number").agg(
            F.sum(F.col("value_sum") * F.col("head_rows")).cast(VALUE_TYPE).alias("total_value")
        )
        table.append({READS: reads.distinct(), TXN_STATE: sums, HEAD_STATE: counts, TOTALS: totals})
    current = table.current(TOTALS)
    return spark.createDataFrame([], f"number bigint, total_value {VALUE_TYPE}") if current is None else current

"""Feed-quality and block-level reports over decoded heads and transactions.

Dedup rules used throughout: "one row per hash, earliest delivery" keeps the
delivery with the smallest ``(received_at, chunk_id, event_no)``.  It is a
``min_by`` aggregate, which Spark combines map-side before the shuffle, so a
hash delivered many times costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockpulse.functions.values import VALUE_TYPE, is_valid_value, lower_ascii
from blockpulse.session import materialize

DELIVERY_ORDER = ["received_at", "chunk_id", "event_no"]


def earliest(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """One row per ``keys`` with ``cols`` from the earliest delivery."""
    pick = F.min_by(F.struct(*cols), F.struct(*DELIVERY_ORDER)).alias("_first")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])


def block_totals_by_hash(txns: DataFrame, heads: DataFrame) -> DataFrame:
    """Per head hash: distinct valid transactions and their exact value total.

    Transactions count once per ``(hash, block_hash)`` and heads once per
    hash, so redeliveries and competing blocks do not inflate the totals.
    """
    valid = txns.where(is_valid_value(F.col("value")))
    per_txn = earliest(valid, ["hash", "block_hash"], ["value"])
    per_block = per_txn.groupBy("block_hash").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(F.col("value").cast(VALUE_TYPE)).cast(VALUE_TYPE).alias("total_value"),
    )
    h = earliest(heads, ["hash"], ["number"])
    joined = per_block.join(h, per_block["block_hash"] == h["hash"], "inner")
    return joined.select("hash", "number", "txn_count", "total_value")


def competing_blocks(heads: DataFrame) -> DataFrame:
    """Heights at which two or more different heads arrived, with those hashes."""
    pairs = heads.select("number", "hash").distinct()
    grouped = pairs.groupBy("number").agg(
        F.count(F.lit(1)).alias("block_count"),
        F.sort_array(F.collect_list("hash")).alias("hashes"),
    )
    return grouped.where(F.col("block_count") >= 2)


def txn_reinclusion(txns: DataFrame) -> DataFrame:
    """Transactions that appear in more than one block."""
    pairs = txns.select("hash", "block_hash").distinct()
    grouped = pairs.groupBy("hash").agg(
        F.count(F.lit(1)).alias("block_count"),
        F.sort_array(F.collect_list("block_hash")).alias("block_hashes"),
    )
    return grouped.where(F.col("block_count") >= 2)


def orphan_transactions(txns: DataFrame, heads: DataFrame) -> DataFrame:
    """Transactions whose block head never arrived, per ``(hash, block_hash)``."""
    per_pair = txns.groupBy("hash", "block_hash").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received_at")
    )
    head_hashes = heads.select(F.col("hash").alias("head_hash")).distinct()
    return per_pair.join(head_hashes, per_pair["block_hash"] == head_hashes["head_hash"], "left_anti")


def empty_blocks(txns: DataFrame, heads: DataFrame) -> DataFrame:
    """Heads that no accepted transaction names as its block."""
    h = earliest(heads, ["hash"], ["number"])
    named = txns.select("block_hash").distinct()
    return h.join(named, h["hash"] == named["block_hash"], "left_anti").select("hash", "number")


def missing_parents(heads: DataFrame) -> DataFrame:
    """Heads whose parent head is not in the data: breaks in the received chain."""
    h = earliest(heads, ["hash"], ["number", "parent_hash"])
    known = heads.select(F.col("hash").alias("known_hash")).distinct()
    return h.join(known, h["parent_hash"] == known["known_hash"], "left_anti").select("hash", "number", "parent_hash")


def head_arrival_lag(txns: DataFrame, heads: DataFrame) -> DataFrame:
    """Per named block: head arrival against its transactions' arrivals."""
    h = earliest(heads, ["hash"], ["number", "received_at"]).select(
        F.col("hash").alias("head_hash"), "number", F.col("received_at").alias("head_received_at")
    )
    t = txns.select("block_hash", "received_at")
    joined = t.join(h, t["block_hash"] == h["head_hash"], "inner")
    return joined.groupBy("head_hash", "number", "head_received_at").agg(
        F.min("received_at").alias("first_txn_at"),
        F.max("received_at").alias("last_txn_at"),
        F.count(F.lit(1)).alias("txn_rows"),
        F.count(F.when(F.col("received_at") < F.col("head_received_at"), True)).alias("txns_before_head"),
    ).select(
        F.col("head_hash").alias("hash"),
        "number",
        "head_received_at",
        "first_txn_at",
        "last_txn_at",
        "txn_rows",
        "txns_before_head",
    )


def head_txn_lag_quantiles(txns: DataFrame, heads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour: approximate median and 99th percentile of how long transactions arrive after their head.

    Each transaction counts once per block, by the first arrival of both; a
    negative lag means that it came first.  Ranks are off by n / ``accuracy`` at most.
    """
    first = txns.groupBy("hash", "block_hash").agg(F.min("received_at").alias("received_at"))
    known = heads.groupBy(F.col("hash").alias("block_hash")).agg(F.min("received_at").alias("head_at"))
    lag = F.unix_micros("received_at") - F.unix_micros("head_at")
    lags = first.join(known, "block_hash").select(F.date_trunc("hour", F.col("received_at")).alias("hour_start"), lag.alias("lag"))
    found = lags.groupBy("hour_start").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("q"))
    return found.select("hour_start", "n", *[(F.col("q")[i] / F.lit(1e6)).alias(name) for i, name in enumerate(("p50_seconds", "p99_seconds"))])


def block_height_gaps(heads: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Maximal runs of missing block numbers between the lowest and highest received.

    The next present number after each number is found in two levels so no
    task has to see every number: within fixed-width buckets of numbers by a
    window, and across buckets from a one-row-per-bucket summary.
    """
    numbers = materialize(
        heads.sparkSession,
        heads.select("number").distinct().withColumn("bucket", F.floor(F.col("number") / F.lit(bucket_width)).cast("bigint")),
        "block_numbers",
    )
    within = numbers.withColumn(
        "next_in_bucket", F.lead("number").over(Window.partitionBy("bucket").orderBy("number"))
    )
    buckets = within.groupBy("bucket").agg(F.min("number").alias("bucket_min"))
    following = buckets.select(
        "bucket", F.lead("bucket_min").over(Window.orderBy("bucket")).alias("next_bucket_min")
    )
    joined = within.join(following, "bucket", "inner")
    nxt = F.coalesce(F.col("next_in_bucket"), F.col("next_bucket_min"))
    gaps = joined.where(nxt > F.col("number") + 1).select(
        (F.col("number") + 1).alias("gap_start"), (nxt - 1).alias("gap_end")
    )
    return gaps.select("gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("gap_size"))


def duplicate_deliveries(payloads: DataFrame) -> DataFrame:
    """Payload texts delivered more than once per feed.

    Grouping runs on a SHA-256 digest of the payload, which also picks one
    delivery of each repeated payload; only that delivery's text is then fetched.
    """
    place = ["feed", "chunk_id", "event_no"]
    stats = payloads.select(*place, F.sha2(F.col("payload"), 256).alias("digest"), "received_at", "conn_id").groupBy("feed", "digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct("conn_id").alias("conn_count"),
        F.min(F.struct("chunk_id", "event_no")).alias("first"),
    ).where(F.col("copies") >= 2)
    known = stats.select("feed", "first.*", "copies", "first_received_at", "last_received_at", "conn_count")
    return payloads.select(*place, "payload").join(known, place).select(
        "feed", "payload", "copies", "first_received_at", "last_received_at", "conn_count"
    )


def miner_block_counts(heads: DataFrame) -> DataFrame:
    """Distinct blocks per miner (lower case) and its share of all blocks.

    The per-miner counts are written once to the checkpoint folder; the total
    is one scalar aggregate over that copy, used as a literal, so no single
    task has to see every miner and the heads are decoded once.
    """
    h = earliest(heads, ["hash"], ["miner"]).select("hash", lower_ascii(F.col("miner")).alias("miner"))
    counts = materialize(heads.sparkSession, h.groupBy("miner").agg(F.count(F.lit(1)).alias("blocks")), "miner_counts")
    total = counts.agg(F.sum("blocks")).first()[0] or 0
    share = (F.col("blocks") / F.lit(total)) if total else F.lit(None).cast("double")
    return counts.select("miner", "blocks", share.cast("double").alias("share"))

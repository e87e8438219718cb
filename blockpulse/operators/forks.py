"""Which branch of a forked chain lasts, and what that means for its transactions.

A head's *reach* is the number of heads on the longest line of parent links from
it down to a descendant, itself included.  Where several heads share a parent
(rivals), the one with the largest reach stays.

Reach is found by doubling: after round ``k`` every head knows the longest line
within its next ``2^k`` levels and its ancestor ``2^k`` levels up, to which it
then offers its own line.  A chain of any length takes about log2(n) rounds, each
an aggregation that Spark combines before the shuffle.  A lost rival's descendants
are found by cutting the link above it and walking every head to its root.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockpulse.operators.chain import walk_to_roots
from blockpulse.session import growing, materialize


def merged_heads(heads: DataFrame, peer_heads: DataFrame) -> DataFrame:
    """One row ``(hash, number, parent_hash)`` per head of both nodes.

    The feed's earliest delivery decides; a head that only the second node saw
    takes its first log entry.
    """
    link = F.struct("number", "parent_hash").alias("link")
    order = "struct<peer: int, received_at: timestamp, chunk_id: bigint, event_no: int>"
    fed = heads.select("hash", link, F.struct(F.lit(0), "received_at", "chunk_id", "event_no").cast(order).alias("seen"))
    logged = peer_heads.select("hash", link, F.struct(F.lit(1), F.lit(None), "peer_head_id", F.lit(0)).cast(order).alias("seen"))
    return fed.union(logged).groupBy("hash").agg(F.min_by("link", "seen").alias("link")).select("hash", "link.*")


def longest_lines(nodes: DataFrame) -> DataFrame:
    """``nodes(hash, number, parent_hash)`` with ``reach``; heads that are their own ancestor are left out."""
    spark = nodes.sparkSession
    nodes = materialize(spark, nodes, "fork_heads")
    known = growing(nodes.select(F.col("hash").alias("up")))
    state = nodes.join(known, nodes["parent_hash"] == known["up"], "left").select("hash", "up", F.lit(1).cast("bigint").alias("reach"))
    state = materialize(spark, state, "fork_lines")
    for k in range(math.ceil(math.log2(max(nodes.count(), 2))) + 1):
        climbing = state.where(F.col("up").isNotNull())
        if climbing.isEmpty():
            break
        above = state.select(F.col("hash").alias("up"), F.col("up").alias("next"))
        none = F.lit(None)
        offers = (
            state.select("hash", "reach", none.cast("string").alias("up"))
            .union(climbing.select("up", F.col("reach") + 2**k, none.cast("string")))
            .union(climbing.select("hash", "up").join(growing(above), "up").select("hash", none.cast("bigint"), "next"))
        )
        state = materialize(spark, offers.groupBy("hash").agg(F.max("reach").alias("reach"), F.max("up").alias("up")), "fork_lines")
    # Whoever still climbs after so many levels has reached a loop, and together they reach all of it.
    loops = state.where(F.col("up").isNotNull()).select(F.col("up").alias("hash")).distinct()
    lines = nodes.join(growing(state.select("hash", "reach")), "hash").join(growing(loops), "hash", "left_anti")
    return materialize(spark, lines.select("hash", "number", "parent_hash", "reach"), "fork_reach")


def rival_groups(lines: DataFrame) -> DataFrame:
    """Per parent with two or more heads on it: their lowest number, how many they are, and the one that stays.

    Of equal reach, the smallest hash stays.
    """
    rank = F.struct(-F.col("reach"), "hash")
    groups = lines.groupBy("parent_hash").agg(
        F.min("number").alias("number"), F.count(F.lit(1)).alias("branches"), F.max("reach").alias("best"), F.min_by("hash", rank).alias("winner")
    )
    return groups.where("branches > 1")


def losing_rivals(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """The rivals that do not stay."""
    return lines.join(growing(groups.select("parent_hash", "winner")), "parent_hash").where(F.col("hash") != F.col("winner"))


def reorg_depth(heads: DataFrame, peer_heads: DataFrame) -> DataFrame:
    """Per fork: how many heads in a row the second-longest branch held, and which branch won if one is longest."""
    lines = longest_lines(merged_heads(heads, peer_heads))
    groups = rival_groups(lines)
    depth = losing_rivals(lines, groups).groupBy("parent_hash").agg(F.max("reach").alias("depth"))
    settled = F.col("best") > F.col("depth")
    return groups.join(depth, "parent_hash").select(
        "parent_hash", "number", "branches", "depth", settled.alias("settled"), F.when(settled, F.col("winner")).alias("winner_hash")
    )


def head_fates(heads: DataFrame, peer_heads: DataFrame) -> DataFrame:
    """Every head with ``number``, ``reach`` and ``lost``: whether it is, or descends from, a losing rival."""
    spark = heads.sparkSession
    lines = longest_lines(merged_heads(heads, peer_heads))
    losers = materialize(spark, losing_rivals(lines, rival_groups(lines)).select(F.col("hash").alias("loser")), "fork_losers")
    cut = lines.join(growing(losers), F.col("hash") == F.col("loser"), "left").select("hash", F.when(F.col("loser").isNull(), F.col("parent_hash")).alias("parent_hash"))
    roots = walk_to_roots(materialize(spark, cut, "fork_links")).select("hash", "anc")
    below = roots.join(growing(losers), F.col("anc") == F.col("loser")).select("hash", F.lit(True).alias("lost"))
    return lines.join(growing(below), "hash", "left").select("hash", "number", "reach", F.coalesce("lost", F.lit(False)).alias("lost"))


def transaction_finality(txns: DataFrame, fates: DataFrame) -> DataFrame:
    """Per transaction: whether a block that stays holds it, and how many blocks confirm it.

    ``status`` is ``settled``, ``lost`` (only lost blocks hold it) or ``unknown``
    (no head of its blocks was seen).  Of several blocks that stay, the one of
    largest reach counts, then the smallest hash.
    """
    pairs = txns.select(F.col("hash").alias("txn"), F.col("block_hash").alias("hash")).distinct().join(growing(fates), "hash", "left")
    block = F.struct(F.col("hash").alias("block_hash"), "number", "reach")
    stays = F.when(~F.col("lost"), F.struct(-F.col("reach"), "hash"))
    best = pairs.groupBy("txn").agg(F.min_by(F.when(~F.col("lost"), block), stays).alias("block"), F.max("lost").alias("lost"))
    status = F.when(F.col("block").isNotNull(), "settled").when(F.col("lost"), "lost").otherwise("unknown")
    return best.select(F.col("txn").alias("hash"), status.alias("status"), "block.block_hash", "block.number", F.col("block.reach").alias("confirmations"))

"""Incremental keyed tables: rounds in any order, repeats and compaction equal one pass."""

from pyspark.sql import functions as F

from blockpulse.operators import blocks
from blockpulse.plans import ledger as ledger_plans
from blockpulse.plans import tables


def chunk_rounds(frames, n):
    """Disjoint chunk_id ranges of the reads, as a test splits a capture into landings."""
    ids = sorted(r.chunk_id for r in frames.select("chunk_id").collect())
    cuts = [ids[len(ids) * i // n] for i in range(1, n)]
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("chunk_id") >= lo)
        if hi is not None:
            cond = cond & (F.col("chunk_id") < hi)
        parts.append(frames.where(cond))
    return parts


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_transaction_table_rounds_with_compaction(spark, sf001, scratch):
    frames = ledger_plans.txn_frames(spark, sf001)
    parts = chunk_rounds(frames, 5)
    order = [parts[3], parts[0], parts[0], parts[4], parts[1], parts[3], parts[2]]
    for part in order:
        got = tables.merge_txn_round(spark, f"{scratch}/txns", part, compact_every=2)
    txns = ledger_plans.txns(spark, sf001)
    first = blocks.earliest(txns, ["hash", "block_hash"], ["from_address", "to_address", "value"])
    stats = txns.groupBy("hash", "block_hash").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    expected = first.join(stats, ["hash", "block_hash"]).select(*got.columns)
    assert rows(got) == rows(expected)


def test_head_table_rounds_with_compaction(spark, sf001, scratch):
    frames = ledger_plans.head_frames(spark, sf001)
    parts = chunk_rounds(frames, 4)
    for part in [parts[2], parts[2], parts[0], parts[3], parts[1]]:
        got = tables.merge_head_round(spark, f"{scratch}/heads", part, compact_every=2)
    heads = ledger_plans.heads(spark, sf001)
    first = blocks.earliest(heads, ["hash"], ["number", "miner", "parent_hash"])
    stats = heads.groupBy("hash").agg(F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("deliveries"))
    expected = first.join(stats, "hash").select(*got.columns)
    assert rows(got) == rows(expected)


def test_totals_increments_equal_block_value_total(spark, sf001, scratch):
    heads = chunk_rounds(ledger_plans.head_frames(spark, sf001), 3)
    txns = chunk_rounds(ledger_plans.txn_frames(spark, sf001), 3)
    for h, t in [(heads[2], txns[0]), (heads[0], txns[2]), (heads[0], txns[2]), (heads[1], txns[1])]:
        got = tables.merge_totals_increment(spark, f"{scratch}/totals", h, t)
    assert rows(got) == rows(ledger_plans.block_value_total(spark, sf001))

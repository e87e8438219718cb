"""What the settled chain says of the transactions: corrected totals, and where money went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockpulse.functions.json_strict import Field, decode
from blockpulse.functions.values import VALUE_TYPE, is_valid_value, lower_ascii
from blockpulse.operators.blocks import earliest
from blockpulse.operators.chain import walk_to_roots
from blockpulse.operators.decode import TXN_FIELDS
from blockpulse.operators.feeds import TXN_FEED, payload_events
from blockpulse.session import growing, materialize


def standing_txns(txns: DataFrame, finality: DataFrame, columns: list[str]) -> DataFrame:
    """One row ``(hash, status, number)`` with ``columns`` per transaction that no lost branch took along.

    The earliest delivery counts; of a settled transaction, the earliest within the block that stays.
    """
    fate = finality.where("status != 'lost'").select("hash", "status", F.col("block_hash").alias("_block"), F.col("number").alias("_number"))
    held = txns.join(growing(fate), "hash").where(F.col("_block").isNull() | (F.col("_block") == F.col("block_hash")))
    return earliest(held, ["hash", "status", "_number"], columns).withColumnRenamed("_number", "number")


def ledger_restatement(txns: DataFrame, finality: DataFrame, published: DataFrame) -> DataFrame:
    """Per block number: the published total, the total of settled transactions counted once, and the difference.

    ``published`` has ``number`` and ``total_value``.
    """
    settled = standing_txns(txns, finality.where("status = 'settled'"), ["value"]).where(is_valid_value(F.col("value")))
    corrected = settled.groupBy("number").agg(F.count(F.lit(1)).alias("txns"), F.sum(F.col("value").cast(VALUE_TYPE)).cast(VALUE_TYPE).alias("corrected_value"))
    zero = F.lit(0).cast(VALUE_TYPE)
    both = published.join(corrected, "number", "full").select(
        "number", F.coalesce("txns", F.lit(0)).cast("bigint").alias("txns"),
        F.coalesce("total_value", zero).alias("published_value"), F.coalesce("corrected_value", zero).alias("corrected_value"),
    )
    return both.withColumn("correction", (F.col("corrected_value") - F.col("published_value")).cast(VALUE_TYPE))


def ordered_transfers(txn_frames: DataFrame, finality: DataFrame) -> DataFrame:
    """Transfers ``(sender, receiver, value, at)`` of more than nothing; ``at`` is their place in the chain."""
    place = [Field("blockNumber", "block_number", "long"), Field("transactionIndex", "position", "long")]
    decoded = decode(payload_events(txn_frames, TXN_FEED), "payload", TXN_FIELDS, extra=place).where("error is null")
    rows = standing_txns(decoded, finality, ["from_address", "to_address", "value", "block_number", "position"])
    value = F.when(is_valid_value(F.col("value")), F.col("value").cast(VALUE_TYPE))
    return rows.select(
        lower_ascii(F.col("from_address")).alias("sender"), lower_ascii(F.col("to_address")).alias("receiver"), value.alias("value"), F.struct("block_number", "position", "hash").alias("at"),
    ).where("value > 0 and at.block_number is not null and at.position is not null")


def funds_trace(transfers: DataFrame, source: str | None = None) -> DataFrame:
    """Every address that money from ``source`` can have reached, by which transfer first, and over how many hops.

    Without a ``source``, the sender of most transfers is followed.  Each round
    passes on what the last one found or found to be reached earlier, so there are
    about as many rounds as the longest trail has hops, and only such addresses take
    part in its join.
    """
    spark = transfers.sparkSession
    transfers = materialize(spark, transfers, "transfers")
    if source is None:
        busiest = transfers.groupBy("sender").count().orderBy(F.desc("count"), "sender").first()
        source = busiest.sender if busiest else ""
    out = transfers.where(F.col("receiver") != F.lit(source))
    direct = out.where(F.col("sender") == F.lit(source))
    reached = materialize(spark, direct.groupBy("receiver").agg(F.min("at").alias("since")).withColumn("new", F.lit(True)), "reached")
    # What the source itself sends is tainted from the start, so it takes no part in the rounds.
    onward = out.where(F.col("sender") != F.lit(source))

    def passed_on(holders: DataFrame) -> DataFrame:
        return onward.join(holders.select(F.col("receiver").alias("sender"), "since"), "sender").where("at > since").drop("since")

    while not reached.where("new").isEmpty():
        found = passed_on(reached.where("new")).groupBy("receiver").agg(F.min("at").alias("since"))
        both = reached.select("receiver", "since", F.col("since").alias("known")).union(found.select("receiver", "since", F.lit(None).cast(reached.schema["since"].dataType)))
        merged = both.groupBy("receiver").agg(F.min("since").alias("since"), F.min("known").alias("known"))
        reached = materialize(spark, merged.select("receiver", "since", (F.col("known").isNull() | (F.col("since") < F.col("known"))).alias("new")), "reached")

    first = F.min_by(F.struct("sender", "at"), "at").alias("first")
    tainted = direct.union(passed_on(reached).select(direct.columns)).groupBy("receiver").agg(first, F.sum("value").cast(VALUE_TYPE).alias("tainted_value"))
    tainted = materialize(spark, tainted, "tainted")
    hops = walk_to_roots(tainted.select(F.col("receiver").alias("hash"), F.col("first.sender").alias("parent_hash"))).select(F.col("hash").alias("receiver"), (F.col("hops") + 1).alias("hops"))
    return tainted.join(hops, "receiver").select(
        F.col("receiver").alias("address"), F.col("first.at.hash").alias("first_hash"), F.col("first.at.block_number").alias("first_number"), "hops", "tainted_value"
    )

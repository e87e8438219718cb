"""Decode feed payloads into typed block heads and transactions, keeping rejects.

A block head needs ``hash``, ``miner``, ``parentHash`` (strings) and
``number`` (a whole number); a transaction needs ``hash``, ``blockHash``,
``from``, ``to`` and ``value``, all strings.  Payloads that fail are kept in a
reject table with their raw text and a reason instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockpulse.functions.json_strict import Field, decode
from blockpulse.functions.values import is_valid_value
from blockpulse.operators.feeds import HEAD_FEED, TXN_FEED, payload_events, reportable_events

HEAD_FIELDS = [
    Field("hash", "hash"),
    Field("miner", "miner"),
    Field("number", "number", "long"),
    Field("parentHash", "parent_hash"),
]

TXN_FIELDS = [
    Field("hash", "hash"),
    Field("blockHash", "block_hash"),
    Field("from", "from_address"),
    Field("to", "to_address"),
    Field("value", "value"),
]

HEAD_COLUMNS = ["chunk_id", "event_no", "received_at", "hash", "miner", "number", "parent_hash"]
TXN_COLUMNS = [
    "chunk_id",
    "event_no",
    "received_at",
    "hash",
    "block_hash",
    "from_address",
    "to_address",
    "value",
]
REJECT_COLUMNS = ["feed", "chunk_id", "event_no", "received_at", "raw", "error"]
OVERSIZE = "oversize"
BAD_VALUE = "bad_value"
ACCEPTED = "accepted"
REJECTED = "rejected"
HEAD_TYPED = ["hash", "miner", "number", "parent_hash"]
TXN_TYPED = ["hash", "block_hash", "from_address", "to_address", "value"]


def decoded_heads(head_frames: DataFrame) -> DataFrame:
    """All head payloads with ``error`` (null when accepted) and typed fields."""
    return decode(payload_events(head_frames, HEAD_FEED), "payload", HEAD_FIELDS)


def decoded_txns(txn_frames: DataFrame) -> DataFrame:
    """All transaction payloads with ``error`` (null when accepted) and typed fields."""
    return decode(payload_events(txn_frames, TXN_FEED), "payload", TXN_FIELDS)


def accepted(decoded: DataFrame, columns: list[str]) -> DataFrame:
    return decoded.where(F.col("error").isNull()).select(*columns)


def decoded_events(frames: DataFrame, feed: str) -> DataFrame:
    """Every payload and every oversize event of one feed, framed and decoded in one pass.

    ``raw`` is the payload or the oversize event's whole text; oversize events
    are not parsed and have the error ``oversize``.
    """
    decoded = decode(reportable_events(frames, feed), "payload", HEAD_FIELDS if feed == HEAD_FEED else TXN_FIELDS)
    return decoded.withColumn(
        "error", F.when(F.col("oversize").isNotNull(), F.lit(OVERSIZE)).otherwise(F.col("error"))
    )


def decode_block_heads(head_frames: DataFrame) -> DataFrame:
    """Accepted block heads, one row per event, repeated deliveries kept."""
    return accepted(decoded_heads(head_frames), HEAD_COLUMNS)


def decode_transactions(txn_frames: DataFrame) -> DataFrame:
    """Accepted transactions, one row per event, repeated deliveries kept."""
    return accepted(decoded_txns(txn_frames), TXN_COLUMNS)


def decode_rejects(head_frames: DataFrame, txn_frames: DataFrame) -> DataFrame:
    """Every payload that failed decoding, plus every oversize event."""
    both = decoded_events(head_frames, HEAD_FEED).select(*REJECT_COLUMNS).unionByName(
        decoded_events(txn_frames, TXN_FEED).select(*REJECT_COLUMNS)
    )
    return both.where(F.col("error").isNotNull())


def contract_creations(txn_frames: DataFrame) -> DataFrame:
    """Contract-creation transactions (``"to": null``), one row per hash.

    These are payloads the strict decoder rejects only because the receiver
    is null.  Fields come from the earliest delivery by
    ``(received_at, chunk_id, event_no)``; ``deliveries`` counts creation
    events with that hash.
    """
    decoded = decode(payload_events(txn_frames, TXN_FEED), "payload", TXN_FIELDS, nullable=("to_address",))
    creations = decoded.where(F.col("error").isNull() & F.col("to_address").isNull())
    order = F.struct("received_at", "chunk_id", "event_no")
    first = F.min_by(F.struct("block_hash", "from_address", "value", "received_at"), order)
    return creations.groupBy("hash").agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries")).select(
        "hash",
        F.col("f.block_hash").alias("block_hash"),
        F.col("f.from_address").alias("from_address"),
        F.col("f.value").alias("value"),
        F.col("f.received_at").alias("first_received_at"),
        "deliveries",
    )


def classify_events(frames: DataFrame, feed: str, check_value: bool = True) -> DataFrame:
    """Every framed event of one feed with its outcome, typed fields and reject reason.

    Columns: ``feed, chunk_id, event_no, conn_id, received_at, raw, error``,
    the feed's typed fields and ``outcome`` ('accepted' or 'rejected').  A
    transaction whose value is not 1 to 38 ASCII digits is rejected as
    ``bad_value``; an oversize event is rejected with its whole text as
    ``raw``.  Writing this once, partitioned by outcome, yields both the typed
    table and the reject table from a single decode.  With
    ``check_value=False`` the value stays unchecked text, as in the plain
    transaction decoder.
    """
    typed = HEAD_TYPED if feed == HEAD_FEED else TXN_TYPED
    error = F.col("error")
    if feed == TXN_FEED and check_value:
        error = F.when(F.col("error").isNull() & ~is_valid_value(F.col("value")), F.lit(BAD_VALUE)).otherwise(
            F.col("error")
        )
    return decoded_events(frames, feed).withColumn("error", error).select(
        "feed",
        "chunk_id",
        "event_no",
        "conn_id",
        "received_at",
        F.when(F.col("error").isNotNull(), F.col("raw")).alias("raw"),
        "error",
        *[F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in typed],
        F.when(F.col("error").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
    )

"""Schema-checked Parquet readers.

Each reader compares the file's schema with the fixed schema the jobs expect
before any data is read: a missing column or a column of another type fails
the read instead of being guessed at.  Only the expected columns are
selected, so the Parquet scan prunes everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Captured feed reads: one row per network read of an SSE feed.
FRAME_SCHEMA = T.StructType(
    [
        T.StructField("chunk_id", T.LongType()),
        T.StructField("conn_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Account (card) transactions in arrival order.
ACCOUNT_TXN_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

# Fraud reports filed against account transactions.
CHARGEBACK_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Block heads as logged by a second node.
PEER_HEAD_SCHEMA = T.StructType(
    [
        T.StructField("peer_head_id", T.LongType()),
        T.StructField("seen_at", T.TimestampType()),
        T.StructField("hash", T.StringType()),
        T.StructField("parent_hash", T.StringType()),
        T.StructField("number", T.LongType()),
    ]
)

# A sequence of whole numbers.
SEQUENCE_SCHEMA = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("value", T.LongType())])


class SchemaMismatch(ValueError):
    """The stored table lacks a column or stores it with another type."""


def check_schema(actual: T.StructType, expected: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` has every expected column and type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the Parquet table at ``path`` after checking it against ``schema``."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, path)
    return df.select(*[f.name for f in schema.fields])


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Captured SSE reads: ``chunk_id, conn_id, received_at, body``."""
    return read_table(spark, path, FRAME_SCHEMA)


def read_account_txns(spark: SparkSession, path: str) -> DataFrame:
    """Account transactions: ``account_id, ts, seq, amount``."""
    return read_table(spark, path, ACCOUNT_TXN_SCHEMA)


def read_chargebacks(spark: SparkSession, path: str) -> DataFrame:
    """Fraud reports: ``case_id, seq, account_id, reported_at, reason``."""
    return read_table(spark, path, CHARGEBACK_SCHEMA)


def read_peer_heads(spark: SparkSession, path: str) -> DataFrame:
    """A second node's block heads: ``peer_head_id, seen_at, hash, parent_hash, number``."""
    return read_table(spark, path, PEER_HEAD_SCHEMA)


def read_sequence(spark: SparkSession, path: str) -> DataFrame:
    """Whole numbers: ``item_id, value``."""
    return read_table(spark, path, SEQUENCE_SCHEMA)

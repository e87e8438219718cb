"""Take stock of the fields that payloads really hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockpulse.functions import compute_once
from blockpulse.functions.json_strict import strict_object
from blockpulse.session import materialize


def json_type(value: Column) -> Column:
    """The JSON type of a variant."""
    kind = F.schema_of_variant(value)
    named = F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
    return named.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number")


def payload_schema_profile(payloads: DataFrame) -> DataFrame:
    """Per feed, path and JSON type: payloads and values that have it, and when it was first and last received.

    Payloads that are not one strict JSON object are left out.  Values are opened
    level by level; each level is counted per payload, so only paths are shuffled,
    and only objects and arrays go on to the next.
    """
    spark = payloads.sparkSession
    base = ["feed", "chunk_id", "event_no", "received_at"]
    parsed = payloads.select(*base, "payload", F.try_parse_json("payload").alias("parsed"))
    level = compute_once(parsed, base, {"value": strict_object(F.col("payload"), F.col("parsed"))}).where("value is not null")
    level = level.select(*base, F.lit("$").alias("path"), "value", F.lit("object").alias("type"))
    counted = []
    while True:
        inner = level.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).select(F.col("key"), F.col("value").alias("inner")))
        path = F.concat("path", F.when(F.col("type") == "array", F.lit("[]")).otherwise(F.concat(F.lit("."), F.col("key"))))
        level = materialize(spark, compute_once(inner, base, {"path": path, "value": F.col("inner"), "type": json_type(F.col("inner"))}), "json_level")
        counted.append(level.groupBy(*base, "path", "type").agg(F.count(F.lit(1)).alias("n")))
        level = level.where(F.col("type").isin("object", "array"))
        if level.isEmpty():
            break
    # Keys may hold dots and brackets, so one payload can have the same path on two levels.
    per_payload = reduce(DataFrame.union, counted).groupBy(*base, "path", "type").agg(F.sum("n").alias("n"))
    return per_payload.groupBy("feed", "path", "type").agg(
        F.count(F.lit(1)).alias("payloads"), F.sum("n").alias("occurrences"), F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at")
    )

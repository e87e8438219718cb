"""What block heads tell about the price of block space, and call data about token transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockpulse.functions.json_strict import Field, decode
from blockpulse.functions.values import VALUE_TYPE, hex_to_decimal, lower_ascii
from blockpulse.operators.blocks import earliest
from blockpulse.operators.decode import HEAD_FIELDS, TXN_FIELDS
from blockpulse.operators.feeds import HEAD_FEED, TXN_FEED, payload_events

BASE_FEE = r"^0x[0-9a-fA-F]{1,15}\z"
# Call data of a token transfer: the method's four bytes, then receiver and amount in 32 bytes each.
TRANSFER = r"^0x(?i:a9059cbb[0-9a-f]{128})\z"
_MARKET_FIELDS = [Field("baseFeePerGas", "base_fee"), Field("gasUsed", "gas_used", "long"), Field("gasLimit", "gas_limit", "long"), Field("timestamp", "seconds", "long")]
# Later times do not fit a timestamp.
_LAST_SECOND = 9_223_372_036_854


def hourly_gas_market(head_frames: DataFrame) -> DataFrame:
    """Per UTC hour of the blocks' own time: how full they were, the range of base fees, and the exact amount burned.

    A block counts once, by its earliest delivery; blocks whose fee, gas or time
    cannot be read are left out.
    """
    decoded = decode(payload_events(head_frames, HEAD_FEED), "payload", HEAD_FIELDS, extra=_MARKET_FIELDS).where("error is null")
    blocks = earliest(decoded, ["hash"], ["base_fee", "gas_used", "gas_limit", "seconds"])
    used = blocks.where(F.col("base_fee").rlike(BASE_FEE) & (F.col("gas_used") >= 0) & (F.col("gas_limit") > 0) & F.col("seconds").between(0, _LAST_SECOND))
    fee = F.conv(F.substring("base_fee", 3, 15), 16, 10).cast("bigint")
    hour = F.timestamp_seconds(F.col("seconds") - F.col("seconds") % 3600)
    priced = used.select(hour.alias("hour_start"), fee.alias("fee"), *[F.col(c).cast("decimal(19,0)").alias(c) for c in ("gas_used", "gas_limit")])
    return priced.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("blocks"),
        (F.sum("gas_used").cast("double") / F.sum("gas_limit").cast("double")).alias("fullness"),
        F.min("fee").alias("min_base_fee"),
        F.max("fee").alias("max_base_fee"),
        F.sum(F.col("fee").cast("decimal(19,0)") * F.col("gas_used")).cast(VALUE_TYPE).alias("burned"),
    )


def token_transfers(txn_frames: DataFrame) -> DataFrame:
    """One row ``(hash, token, sender, receiver, amount)`` per transaction whose call data is a token transfer.

    The earliest delivery of a transaction counts.  Amounts over 38 decimal digits
    are left out.  Call data can be very long, so only a transfer's own digits are
    kept before anything is shuffled.
    """
    decoded = decode(payload_events(txn_frames, TXN_FEED), "payload", TXN_FIELDS, extra=[Field("input", "input")]).where("error is null")
    digits = F.when(F.col("input").rlike(TRANSFER), F.substring("input", 11, 128))
    calls = earliest(decoded.withColumn("digits", digits), ["hash"], ["to_address", "from_address", "digits"]).where("digits is not null")
    receiver = F.concat(F.lit("0x"), F.substring("digits", 25, 40))
    return calls.select(
        "hash", lower_ascii(F.col("to_address")).alias("token"), lower_ascii(F.col("from_address")).alias("sender"),
        lower_ascii(receiver).alias("receiver"), hex_to_decimal(F.substring("digits", 65, 64)).alias("amount"),
    ).where("amount is not null")


def token_holder_flows(transfers: DataFrame) -> DataFrame:
    """Per token and holder: transfers and exact amounts received and sent, and the difference."""
    zero = F.lit(0).cast(VALUE_TYPE)
    got = F.struct(F.col("receiver").alias("holder"), F.lit(1).alias("received"), F.lit(0).alias("sent"), F.col("amount").alias("in"), zero.alias("out"))
    gave = F.struct(F.col("sender").alias("holder"), F.lit(0).alias("received"), F.lit(1).alias("sent"), zero.alias("in"), F.col("amount").alias("out"))
    sides = transfers.select("token", F.inline(F.array(got, gave)))
    flows = sides.groupBy("token", "holder").agg(
        F.sum("received").alias("received_count"), F.sum("in").cast(VALUE_TYPE).alias("received_amount"),
        F.sum("sent").alias("sent_count"), F.sum("out").cast(VALUE_TYPE).alias("sent_amount"),
    )
    return flows.withColumn("net_amount", (F.col("received_amount") - F.col("sent_amount")).cast(VALUE_TYPE))

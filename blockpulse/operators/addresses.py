"""Address and value reports over decoded transactions.

Addresses are compared case-insensitively (ASCII) and reported in lower case.
One token contract receives about a tenth of all transactions, so every
aggregate here is one Spark can combine map-side: a hot address becomes one
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockpulse.functions.values import VALUE_TYPE, is_valid_value, lower_ascii, value_digits, value_wei
from blockpulse.operators.blocks import earliest
from blockpulse.session import materialize


def zero() -> F.Column:
    """Exact zero of the value type."""
    return F.lit(0).cast(VALUE_TYPE)


def unique_txns(txns: DataFrame) -> DataFrame:
    """One row per transaction hash from its earliest delivery."""
    return earliest(txns, ["hash"], ["block_hash", "from_address", "to_address", "value", "received_at"])


def address_value_totals(txns: DataFrame) -> DataFrame:
    """Per address: distinct transactions sent and received and exact value each way."""
    t = unique_txns(txns).select(
        "hash",
        lower_ascii(F.col("from_address")).alias("sender"),
        lower_ascii(F.col("to_address")).alias("receiver"),
        value_wei(F.col("value")).alias("wei"),
    )
    legs = t.select(
        F.explode(
            F.array(
                F.struct(F.col("sender").alias("address"), F.lit(True).alias("sent")),
                F.struct(F.col("receiver").alias("address"), F.lit(False).alias("sent")),
            )
        ).alias("leg"),
        "wei",
    ).select("leg.address", "leg.sent", "wei")
    agg = legs.groupBy("address").agg(
        F.count(F.when(F.col("sent"), True)).alias("sent_count"),
        F.sum(F.when(F.col("sent"), F.col("wei"))).alias("sent_value"),
        F.count(F.when(~F.col("sent"), True)).alias("received_count"),
        F.sum(F.when(~F.col("sent"), F.col("wei"))).alias("received_value"),
    )
    return agg.select(
        "address",
        "sent_count",
        F.coalesce(F.col("sent_value"), zero()).cast(VALUE_TYPE).alias("sent_value"),
        "received_count",
        F.coalesce(F.col("received_value"), zero()).cast(VALUE_TYPE).alias("received_value"),
    )


def receiver_pairs(txns: DataFrame) -> DataFrame:
    """Distinct ``(address, hash)`` pairs of receivers (lower case) and transactions."""
    return txns.select(lower_ascii(F.col("to_address")).alias("address"), "hash").distinct()


def receiver_counts(txns: DataFrame) -> DataFrame:
    """Distinct transaction hashes per receiver (lower case)."""
    return receiver_pairs(txns).groupBy("address").agg(F.count(F.lit(1)).alias("txn_count"))


def top_receivers(txns: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` addresses receiving the most distinct transactions, ranked.

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged at the end, so
    ranking never gathers all addresses in one task.
    """
    top = receiver_counts(txns).orderBy(F.col("txn_count").desc(), F.col("address").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("txn_count").desc(), F.col("address").asc()))
    return top.select(rank.cast("int").alias("rank"), "address", "txn_count")


def heavy_hitter_receivers(txns: DataFrame, report_share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Receivers taking at least ``report_share`` of all distinct transactions.

    After one row per hash, a single aggregate counts the transactions and
    keeps a mergeable frequent-items sketch of ``tracked`` receivers, so memory
    does not grow with the number of addresses.  Its counts are off by less
    than 0.05% of all transactions; the default share sits between the 0.5%
    floor and 1% ceiling of a heavy hitter, so every receiver over 1% is
    listed and none under 0.5% is.
    """
    per_txn = txns.groupBy("hash").agg(F.min(lower_ascii(F.col("to_address"))).alias("address"))
    most = int(1 / report_share) + 1
    sketch = per_txn.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(address, {most}, {tracked})").alias("top")
    )
    return sketch.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(report_share) * F.col("n")).select(
        F.col("t.item").alias("address"), F.col("t.count").alias("est_count")
    )


def address_first_seen(txns: DataFrame) -> DataFrame:
    """First arrival and distinct transactions per address, in either role."""
    legs = txns.select(
        F.explode(F.array(lower_ascii(F.col("from_address")), lower_ascii(F.col("to_address")))).alias("address"),
        "hash",
        "received_at",
    )
    per_pair = legs.groupBy("address", "hash").agg(F.min("received_at").alias("first_seen"))
    return per_pair.groupBy("address").agg(
        F.min("first_seen").alias("first_seen"), F.count(F.lit(1)).alias("txn_count")
    )


def value_histogram(txns: DataFrame) -> DataFrame:
    """Distinct transactions and exact value per number of decimal digits."""
    t = unique_txns(txns).where(is_valid_value(F.col("value")))
    return t.groupBy(value_digits(F.col("value")).alias("digits")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(F.col("value").cast(VALUE_TYPE)).cast(VALUE_TYPE).alias("total_value"),
    )


def hourly_value_volume(txns: DataFrame) -> DataFrame:
    """Distinct transactions and exact valid value per UTC hour of first arrival."""
    t = unique_txns(txns)
    agg = t.groupBy(F.date_trunc("hour", F.col("received_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum(value_wei(F.col("value"))).alias("total_value")
    )
    return agg.select(
        "hour_start", "txn_count", F.coalesce(F.col("total_value"), zero()).cast(VALUE_TYPE).alias("total_value")
    )


def approx_distinct_senders(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per UTC hour of arrival."""
    return txns.groupBy(F.date_trunc("hour", F.col("received_at")).alias("hour_start")).agg(
        F.approx_count_distinct(lower_ascii(F.col("from_address")), rsd).cast("double").alias("est_senders")
    )


def approx_value_quantiles(joined: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the valid join values per block number.

    Pass one keeps a mergeable quantile sketch per number (combined map-side)
    over the values as doubles.  Pass two maps each sketch answer back to an
    exact value of the group: the smallest value whose double is at or above
    it, again a map-side-combined aggregate.  Rank error stays within
    ``n / accuracy`` plus ties among values that share a double.
    """
    rows = joined.where(is_valid_value(F.col("value"))).select(
        "number", F.col("value").cast(VALUE_TYPE).alias("wei")
    ).withColumn("approx", F.col("wei").cast("double"))
    # Both passes read these rows; written once, the join behind them runs once.
    rows = materialize(joined.sparkSession, rows, "quantile_rows")
    sketch = rows.groupBy("number").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("approx", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    marked = rows.join(sketch, "number", "inner")
    picks = {}
    for i, name in enumerate(["p50", "p90", "p99"]):
        picks[name] = F.min(F.when(F.col("approx") >= F.col("q")[i], F.col("wei"))).cast(VALUE_TYPE).alias(name)
    return marked.groupBy("number", "n").agg(*picks.values())

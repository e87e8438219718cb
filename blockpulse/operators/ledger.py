"""Join transactions to block heads; exact totals, counts and changelogs.

Inputs are the typed tables of :mod:`blockpulse.operators.decode`:
transactions ``(chunk_id, event_no, received_at, hash, block_hash,
from_address, to_address, value)`` and heads ``(chunk_id, event_no,
received_at, hash, miner, number, parent_hash)``.

The join is inner, exact and case-sensitive; nothing is deduplicated, so a
head delivered twice doubles its transactions and competing blocks at one
height share a total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockpulse.functions.values import VALUE_TYPE, is_valid_value, value_wei
from blockpulse.session import materialize

JOIN_KEY_COLUMNS = ["txn_chunk_id", "txn_event_no", "head_chunk_id", "head_event_no"]
JOIN_COLUMNS = JOIN_KEY_COLUMNS + ["hash", "value", "number"]

# Labels printed in front of each changelog line.
JOIN_LABEL = "Transactions"
TOTAL_LABEL = "SUM Txn Value"


def value_to_decimal(txns: DataFrame) -> DataFrame:
    """Each transaction's value as an exact DECIMAL(38,0), with a validity flag."""
    return txns.select(
        "chunk_id",
        "event_no",
        "value",
        value_wei(F.col("value")).alias("value_wei"),
        is_valid_value(F.col("value")).alias("valid"),
    )


def join_with_arrival(txns: DataFrame, heads: DataFrame) -> DataFrame:
    """Transaction-to-head join keeping both deliveries' arrival times.

    Columns: the join columns plus ``txn_received_at`` and
    ``head_received_at``.  A shuffled hash or sort-merge join on the block
    hash; AQE may turn it into a broadcast join at run time when the head side
    turns out small, and splits a skewed hash across tasks.
    """
    t = txns.select(
        F.col("chunk_id").alias("txn_chunk_id"),
        F.col("event_no").alias("txn_event_no"),
        F.col("received_at").alias("txn_received_at"),
        "hash",
        "block_hash",
        "value",
    )
    h = heads.select(
        F.col("chunk_id").alias("head_chunk_id"),
        F.col("event_no").alias("head_event_no"),
        F.col("received_at").alias("head_received_at"),
        F.col("hash").alias("head_hash"),
        "number",
    )
    joined = t.join(h, t["block_hash"] == h["head_hash"], "inner")
    return joined.select(*JOIN_COLUMNS, "txn_received_at", "head_received_at")


def txn_block_join(txns: DataFrame, heads: DataFrame) -> DataFrame:
    """Every accepted transaction delivery paired with every matching head delivery."""
    return join_with_arrival(txns, heads).select(*JOIN_COLUMNS)


def block_value_total(txns: DataFrame, heads: DataFrame) -> DataFrame:
    """Exact total value per block number over the transaction-block join.

    The sum over join pairs equals, per head delivery, the sum of the values
    of the transactions naming its hash.  So transactions are first reduced
    to one partial sum per block hash (a map-side partial aggregate), and
    only those per-block sums are joined to the heads: the shuffle carries
    one row per block instead of one per transaction.
    """
    valid = txns.where(is_valid_value(F.col("value"))).select(
        "block_hash", F.col("value").cast(VALUE_TYPE).alias("value_wei")
    )
    per_block = valid.groupBy("block_hash").agg(F.sum("value_wei").alias("block_sum"))
    h = heads.select(F.col("hash").alias("block_hash"), "number")
    joined = per_block.join(h, "block_hash", "inner")
    return joined.groupBy("number").agg(F.sum("block_sum").cast(VALUE_TYPE).alias("total_value"))


def join_changelog(txns: DataFrame, heads: DataFrame) -> DataFrame:
    """The join as an insert-only changelog with printable lines."""
    joined = txn_block_join(txns, heads)
    line = F.concat(
        F.lit(f"{JOIN_LABEL}> +I["),
        F.col("hash"),
        F.lit(", "),
        F.col("value"),
        F.lit(", "),
        F.col("number").cast("string"),
        F.lit("]"),
    )
    return joined.select(*JOIN_KEY_COLUMNS, F.lit("+I").alias("op"), "hash", "value", "number", line.alias("line"))


def total_line(op: str | F.Column, number: F.Column, total: F.Column) -> F.Column:
    """``SUM Txn Value> <op>[<number>, <total>]``."""
    op_col = F.lit(op) if isinstance(op, str) else op
    return F.concat(
        F.lit(f"{TOTAL_LABEL}> "),
        op_col,
        F.lit("["),
        number.cast("string"),
        F.lit(", "),
        total.cast("string"),
        F.lit("]"),
    )


def block_value_changelog(txns: DataFrame, heads: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per-number totals as a retracting changelog.

    Join rows with a valid value are ordered per number by arrival (the later
    ``received_at`` of the two deliveries, then the delivery ids).  The first
    row inserts the number (``+I``, version 1); each later row that changes
    the running total retracts the previous total (``-U``) and publishes the
    new one (``+U``) under the next version.  A zero value changes nothing
    and emits nothing.

    Running totals, row positions and versions are prefix sums computed in
    two levels: within ``(number, arrival bucket)`` windows, plus the sums of
    the number's earlier buckets from a one-row-per-bucket summary.  A block
    number with a very large share of the rows is thus spread over as many
    tasks as it has arrival buckets.
    """
    joined = join_with_arrival(txns, heads).where(is_valid_value(F.col("value")))
    arrival_us = F.unix_micros(F.greatest("txn_received_at", "head_received_at"))
    rows = joined.select(
        "number",
        arrival_us.alias("arrival_us"),
        *JOIN_KEY_COLUMNS,
        F.col("value").cast(VALUE_TYPE).alias("value_wei"),
    ).withColumn("bucket", F.floor(F.col("arrival_us") / F.lit(bucket_seconds * 1_000_000)).cast("bigint"))
    rows = rows.withColumn("nz", (F.col("value_wei") != 0).cast("int"))
    # Both levels read the join rows; writing the narrow rows once keeps the
    # decode and the join from running a second time.
    rows = materialize(txns.sparkSession, rows, "changelog_rows")
    order = ["arrival_us", *JOIN_KEY_COLUMNS]
    inside = Window.partitionBy("number", "bucket").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select(
        "number",
        "bucket",
        "value_wei",
        "nz",
        F.sum("value_wei").over(upto).alias("sum_in"),
        F.sum("nz").over(upto).alias("nz_in"),
        F.row_number().over(inside).alias("rn_in"),
    )
    # The bucket summary comes from the window's own output, which is already
    # partitioned by number and bucket.
    summary = local.groupBy("number", "bucket").agg(
        F.max("sum_in").alias("b_sum"),
        F.max("nz_in").alias("b_nz"),
        F.max("rn_in").alias("b_rows"),
        F.max(F.when(F.col("rn_in") == 1, F.col("nz"))).alias("b_first_nz"),
    )
    across = Window.partitionBy("number").orderBy("bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        "number",
        "bucket",
        F.coalesce(F.sum("b_sum").over(before), F.lit(0)).alias("off_sum"),
        F.coalesce(F.sum("b_nz").over(before), F.lit(0)).alias("off_nz"),
        F.coalesce(F.sum("b_rows").over(before), F.lit(0)).alias("off_rows"),
        F.first("b_first_nz").over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("first_nz"),
    )
    stepped = local.join(offsets, ["number", "bucket"], "inner").select(
        "number",
        "value_wei",
        (F.col("off_sum") + F.col("sum_in")).cast(VALUE_TYPE).alias("running"),
        (F.col("off_rows") + F.col("rn_in")).alias("rn"),
        (F.col("off_nz") + F.col("nz_in") - F.col("first_nz") + 1).alias("later_version"),
    )
    emitting = stepped.where((F.col("rn") == 1) | (F.col("value_wei") != 0))
    versioned = emitting.select(
        "number",
        "running",
        (F.col("running") - F.col("value_wei")).cast(VALUE_TYPE).alias("previous"),
        (F.col("rn") == 1).alias("first"),
        F.when(F.col("rn") == 1, F.lit(1)).otherwise(F.col("later_version")).cast("int").alias("version"),
    )
    changes = F.when(
        F.col("first"),
        F.array(F.struct(F.lit("+I").alias("op"), F.col("running").alias("total_value"))),
    ).otherwise(
        F.array(
            F.struct(F.lit("-U").alias("op"), F.col("previous").alias("total_value")),
            F.struct(F.lit("+U").alias("op"), F.col("running").alias("total_value")),
        )
    )
    out = versioned.select("number", "version", F.explode(changes).alias("c"))
    return out.select(
        "number",
        "version",
        F.col("c.op").alias("op"),
        F.col("c.total_value").alias("total_value"),
        total_line(F.col("c.op"), F.col("number"), F.col("c.total_value")).alias("line"),
    )


def fold_changelog(changelog: DataFrame) -> DataFrame:
    """Latest total per number from a retracting changelog (its last insert or update)."""
    latest = changelog.where(F.col("op").isin("+I", "+U")).groupBy("number").agg(
        F.max_by("total_value", "version").alias("total_value")
    )
    return latest.select("number", F.col("total_value").cast(VALUE_TYPE).alias("total_value"))


def txn_count(txns: DataFrame) -> DataFrame:
    """Number of accepted transaction deliveries (one row, 0 when empty)."""
    return txns.agg(F.count(F.lit(1)).alias("txn_count"))


def windowed_count(txns: DataFrame, length: str, slide: str | None = None) -> DataFrame:
    """Deliveries per epoch-aligned arrival window ``[start, start + length)``."""
    window = F.window("received_at", length, slide) if slide else F.window("received_at", length)
    counts = txns.groupBy(window.alias("w")).agg(F.count(F.lit(1)).alias("txn_count"))
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "txn_count"
    )


def tumbling_count(txns: DataFrame, length: str = "16 seconds") -> DataFrame:
    """Deliveries per 16-second arrival window; empty windows give no row."""
    return windowed_count(txns, length)


def sliding_txn_count(txns: DataFrame, length: str = "60 seconds", slide: str = "15 seconds") -> DataFrame:
    """Deliveries per one-minute arrival window advancing every 15 seconds."""
    return windowed_count(txns, length, slide)


def proctime_tumbling_count(txns: DataFrame, length: str = "16 seconds") -> DataFrame:
    """Accepted transactions per window of engine processing time.

    Each row is stamped with ``current_timestamp()``, which on a stream is the
    time of the micro-batch that reads it.
    """
    stamped = txns.select(F.current_timestamp().alias("received_at"))
    return windowed_count(stamped, length)

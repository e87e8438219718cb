"""Per-key ordered computations that stay parallel when one key is hot.

A window ``partitionBy(key).orderBy(time)`` sends every row of a key to one
task; with one account holding a large share of all rows that task becomes the
whole job.  Rules that only look back a bounded time can instead cut each
key's timeline into fixed time buckets and give every bucket a copy of the
rows just before it (the *context*).  A window partitioned by
``(key, bucket)`` then sees everything the rule needs, buckets run in
parallel, and only rows near a bucket edge are copied.

For values that depend on arbitrarily old rows (the previous row of a key, or
a running maximum) a one-row-per-bucket summary is carried forward across
buckets with a second, much smaller window.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockpulse.session import materialize

MICROS = 1_000_000
DEFAULT_BUCKET_SECONDS = 3600
#: Rows that one task is to sort or group at once.
TASK_ROWS = 500_000
#: Rows of one key that are to stay together; a task has several keys.
KEY_ROWS = 10_000


def busy_keys(rows: DataFrame, key: str) -> tuple[DataFrame, int]:
    """The values of ``key`` with more than ``KEY_ROWS`` rows, and the number of all rows, from one scan.

    All other values share one row of the stored table.  As Spark knows its size, it
    only broadcasts the table where that is cheap.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    busy = F.when(F.col("n") > KEY_ROWS, F.col(key)).alias(key)
    stored = materialize(rows.sparkSession, counts.groupBy(busy).agg(F.sum("n").alias("n")), "busy_keys")
    return stored.where(F.col(key).isNotNull()).select(key), stored.agg(F.sum("n")).first()[0] or 0


def spread(rows: DataFrame, *keys: str, counted: DataFrame | int | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` over as many tasks as their number asks for.

    With a fixed number of shuffle partitions, a task's share, and the memory to
    sort or group it, grows with the table.  It also grows where Spark may merge
    partitions, as it merges them down to about the number of cores.  So the
    number is given, unless one task could take all rows.  ``counted`` is a table
    of about as many rows that is cheaper to count, or their number.
    """
    spark = rows.sparkSession
    number = counted if isinstance(counted, int) else (rows if counted is None else counted).count()
    tasks = math.ceil(number / TASK_ROWS)
    if tasks <= 1:
        return rows.repartition(*keys)
    cores = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(max(tasks, cores), *keys)


def bucket_micros(lookback_seconds: float, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> int:
    """A bucket width (in microseconds) of at least the lookback."""
    return int(max(bucket_seconds, math.ceil(lookback_seconds)) * MICROS)


def time_bucket(time_us: F.Column, width_us: int = DEFAULT_BUCKET_SECONDS * MICROS) -> F.Column:
    """Number of the time bucket that holds ``time_us``."""
    return F.floor(time_us / F.lit(width_us)).cast("bigint")


def with_context(
    rows: DataFrame, time_us: str, lookback_us: int, width_us: int
) -> DataFrame:
    """Place each row in its time bucket, copying it into the next bucket as context.

    Adds ``bucket`` and ``is_context``.  A row within ``lookback_us`` of the
    start of the next bucket appears there a second time with
    ``is_context = true``; ``lookback_us`` must not exceed ``width_us``.
    """
    if lookback_us > width_us:
        raise ValueError("lookback must not exceed the bucket width")
    bucket = F.floor(F.col(time_us) / F.lit(width_us)).cast("bigint")
    next_start = (bucket + 1) * F.lit(width_us)
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("is_context"))
    ctx = F.struct((bucket + 1).alias("bucket"), F.lit(True).alias("is_context"))
    placements = F.when(F.col(time_us) >= next_start - F.lit(lookback_us), F.array(own, ctx)).otherwise(F.array(own))
    return rows.withColumn("_place", F.explode(placements)).select(
        *rows.columns, F.col("_place.bucket").alias("bucket"), F.col("_place.is_context").alias("is_context")
    )


def previous_in_key(
    rows: DataFrame, key: str, order: list[str], carry: list[str], bucket: str = "bucket"
) -> DataFrame:
    """Columns ``prev_<c>`` of the key's previous row, however far back it is.

    ``rows`` holds own rows only (no context) with a ``bucket`` column; the
    previous row inside the bucket comes from a window per ``(key, bucket)``,
    and for a bucket's first row from the last row of the key's previous
    non-empty bucket.
    """
    w = Window.partitionBy(key, bucket).orderBy(*order)
    inside = rows.select(
        "*", *[F.lag(c).over(w).alias(f"_in_{c}") for c in carry], F.row_number().over(w).alias("_pos")
    )
    # The summary is taken from the window's output, which is already
    # partitioned by (key, bucket): no second evaluation of ``rows``.
    last = inside.groupBy(key, bucket).agg(F.max_by(F.struct(*carry), F.col("_pos")).alias("_last"))
    wb = Window.partitionBy(key).orderBy(bucket)
    carried = last.select(key, bucket, F.lag("_last").over(wb).alias("_before"))
    joined = inside.join(carried, [key, bucket], "inner")
    return joined.select(
        *rows.columns,
        *[
            F.when(F.col("_pos") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"_in_{c}")).alias(f"prev_{c}")
            for c in carry
        ],
    )


def first_at_or_after(rows: DataFrame, probes: DataFrame, key: str, time_us: str, at_us: str, out: str) -> DataFrame:
    """``probes`` with ``out``: the key's earliest row time at or after ``at_us``, or null if there is none.

    Rows and probes meet in the time bucket of the probe, where a scan from the
    latest time backwards hands each probe the nearest row time.  A probe after
    the bucket's last row takes the first time of the key's next bucket with
    rows, from a summary of one row per bucket.
    """
    carried = F.struct(*[F.col(c) for c in probes.columns])
    asked = probes.select(
        F.col(key).alias("_key"), time_bucket(F.col(at_us)).alias("_bucket"), F.col(at_us).alias("_at"),
        F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_row"), carried.alias("_probe"),
    )
    known = rows.select(
        F.col(key).alias("_key"), time_bucket(F.col(time_us)).alias("_bucket"), F.col(time_us).alias("_at"),
        F.lit(0).alias("_kind"), F.col(time_us).alias("_row"), F.lit(None).cast(asked.schema["_probe"].dataType).alias("_probe"),
    )
    marks = known.unionByName(asked)
    backwards = Window.partitionBy("_key", "_bucket").orderBy(F.col("_at").desc(), "_kind")
    scanned = marks.withColumn("_near", F.last("_row", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    firsts = marks.groupBy("_key", "_bucket").agg(F.min("_row").alias("_first"))
    later = Window.partitionBy("_key").orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = firsts.select("_key", "_bucket", F.last("_first", ignorenulls=True).over(later).alias("_next"))
    return (
        scanned.where("_kind = 1")
        .join(following, ["_key", "_bucket"])
        .select("_probe.*", F.coalesce("_near", "_next").alias(out))
    )


def range_buckets(rows: DataFrame, order_col: str) -> DataFrame:
    """Add ``bucket``: consecutive ranges of ``order_col`` with about the same number of rows.

    The ranges are those of Spark's range partitioning, so far-off values do
    not gather the rest in one bucket.  They come from a sample and may differ
    between runs of the same plan, so the rows are written once and read back.
    """
    ranged = rows.repartitionByRange(order_col).withColumn("bucket", F.spark_partition_id())
    return materialize(rows.sparkSession, ranged, "range_buckets")


def max_before(rows: DataFrame, order: list[str], value: str, out: str, bucket: str = "bucket") -> DataFrame:
    """``out`` = largest ``value`` among rows earlier in ``order``, over the whole table.

    A running maximum within each bucket, plus the maximum of all earlier
    buckets from a one-row-per-bucket summary.
    """
    w = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_in", F.max(value).over(w))
    summary = inside.groupBy(bucket).agg(F.max(value).alias("_bmax"))
    wb = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(bucket, F.max("_bmax").over(wb).alias("_carry"))
    joined = inside.join(carried, bucket, "inner")
    best = F.when(F.col("_in").isNull(), F.col("_carry")).when(F.col("_carry").isNull(), F.col("_in")).otherwise(
        F.greatest("_in", "_carry")
    )
    return joined.select(*rows.columns, best.alias(out))


def carried_before(
    rows: DataFrame, keys: list[str], order: str, value: str, out: str,
    aggregate: Callable[[str], Column], combine: Callable[[Column, Column], Column], bucket: str = "bucket",
) -> DataFrame:
    """``out`` = ``aggregate`` of ``value`` over the key's earlier rows, however many there are.

    ``bucket`` cuts each key's order into ranges.  A range's own earlier rows and
    the summary of all earlier ranges are put together by ``combine``, which
    gets null where there are none.
    """
    earlier = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_in", aggregate(value).over(earlier))
    summary = inside.groupBy(*keys, bucket).agg(aggregate(value).alias("_all"))
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, bucket, aggregate("_all").over(across).alias("_carry"))
    return inside.join(carried, [*keys, bucket]).select(*[inside[c] for c in rows.columns], combine(F.col("_in"), F.col("_carry")).alias(out))

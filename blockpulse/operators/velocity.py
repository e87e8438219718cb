"""How often and how much an account paid shortly before each of its transactions.

Counts and sums over a sliding range come from running totals.  A row leaves a mark
on its account's timeline when it happens, and one at the end of each range, when it
is too old to count.  One scan in order of time adds the first and subtracts the
others, so cost does not depend on how many rows a range holds.

Most accounts fit into one task, so their rows are sent once and leave their marks
there.  The timeline of a busy account is cut into time buckets, which are spread over
many tasks; totals of earlier buckets come from a summary of one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockpulse.functions.values import is_readable
from blockpulse.operators.fraud import dedup_by_seq
from blockpulse.operators.ordered import MICROS, busy_keys, spread, time_bucket

RANGES = {"1h": 3600, "24h": 86_400}
_MONEY = "decimal(38,2)"


def _bucket(at: Column) -> Column:
    return F.when(F.col("busy"), time_bucket(at)).otherwise(F.lit(0))


def _totals(ranges: dict[str, int]) -> dict[str, Column]:
    """Over marks: count and sum of the rows still inside each range, and the time of the last row."""
    totals = {}
    for name in ranges:
        counts = F.col("mark").isin("", name)
        totals |= {f"txns_{name}": F.sum(F.when(counts, F.col("n"))), f"amount_{name}": F.sum(F.when(counts, F.col("paid")))}
    return totals | {"last_at": F.max(F.when(F.col("mark") == "", F.col("at")))}


def account_velocity(txns: DataFrame, ranges: dict[str, int] | None = None) -> DataFrame:
    """Every distinct transaction with its account's earlier ones in each range.

    ``ranges`` maps a suffix to a length in seconds; a row exactly that far back
    is outside.  Rows are in order of ``(ts, seq)``.  Amounts count with two
    decimals, refunds subtract, and unreadable amounts add nothing.
    ``seconds_since_prev`` is null for an account's first row.  Rows without
    account or time are left out.
    """
    ranges = ranges or RANGES
    busy, number = busy_keys(txns, "account_id")
    amount = F.coalesce(F.when(is_readable(F.col("amount")), F.col("amount").try_cast("decimal(28,2)")), F.lit(0).cast("decimal(28,2)"))
    rows = dedup_by_seq(txns, number).select("account_id", "seq", F.unix_micros("ts").alias("at"), amount.alias("amount"))
    rows = rows.where("account_id is not null and at is not null").join(busy.withColumn("busy", F.lit(True)), "account_id", "left")

    own = F.struct(F.lit("").alias("mark"), F.col("at"), F.lit(1).alias("n"), F.col("amount").alias("paid"))
    ends = [F.struct(F.lit(name).alias("mark"), (F.col("at") + length * MICROS).alias("at"), F.lit(-1).alias("n"), (-F.col("amount")).alias("paid")) for name, length in ranges.items()]
    marks = F.array(own, *ends)

    buckets = F.array_distinct(F.array(*[_bucket(F.col("at") + length * MICROS) for length in (0, *ranges.values())]))
    placed = spread(rows.select("*", F.explode(buckets).alias("bucket")), "account_id", "bucket", counted=number)
    here = placed.select("account_id", "bucket", "seq", "busy", F.inline(marks)).where(_bucket(F.col("at")) == F.col("bucket"))
    # At one time the ends of ranges come before the rows, which do not count what is that old.
    before = Window.partitionBy("account_id", "bucket").orderBy("at", F.col("mark") == "", "seq").rowsBetween(Window.unboundedPreceding, -1)
    totals = _totals(ranges)
    scanned = here.select("*", *[total.over(before).alias(f"{name}_here") for name, total in totals.items()]).where("mark = ''")

    summary = rows.where("busy").select("account_id", F.inline(marks)).groupBy("account_id", time_bucket(F.col("at")).alias("bucket")).agg(*[total.alias(name) for name, total in totals.items()])
    earlier = Window.partitionBy("account_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("account_id", "bucket", *[(F.max if name == "last_at" else F.sum)(name).over(earlier).alias(name) for name in totals])

    zero = F.lit(0)
    inside = []
    for name in ranges:
        txn_count, paid = f"txns_{name}", f"amount_{name}"
        inside += [
            (F.coalesce(f"{txn_count}_here", zero) + F.coalesce(txn_count, zero)).alias(txn_count),
            (F.coalesce(f"{paid}_here", zero) + F.coalesce(paid, zero)).cast(_MONEY).alias(paid),
        ]
    since = ((F.col("at") - F.coalesce("last_at_here", "last_at")) / F.lit(float(MICROS))).alias("seconds_since_prev")
    return scanned.join(carried, ["account_id", "bucket"], "left").select("seq", "account_id", F.timestamp_micros("at").alias("ts"), *inside, since)

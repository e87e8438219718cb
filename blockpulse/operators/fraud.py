"""The account fraud rule: a tiny amount directly followed by a large one.

Per account, rows are taken in ``(ts, seq)`` order.  Every row starts a timer
of ``T`` seconds; any timer that fires clears the account's small-amount
flag, and a timer due exactly at a row's time fires first.  Processing a row:
if the flag is set and the amount is large, alert; clear the flag; if the
amount is small, set it.

That sequential rule has a closed form needing no state.  With

    expiry(i) = T + min{ ts(j) : j <= i, ts(j) > ts(i) - T }

(the first timer still pending at row ``i`` fires at ``expiry(i)``), row ``i``
alerts when row ``i-1`` is small, row ``i`` is large and
``ts(i) < expiry(i-1)`` (policy ``any_timer``): no timer fires after row ``i-1``
up to row ``i``.  Policy ``own_timer`` lets only the small row's own timer cancel
the pair: ``ts(i) < ts(i-1) + T``.

Everything the rule needs for row ``i`` lies at most ``2T`` before it, so the
windows run per ``(account, time bucket)`` with ``2T`` of context
(:mod:`blockpulse.operators.ordered`): a hot account is spread over many tasks.
Null and NaN amounts are neither small nor large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockpulse.functions.values import LARGE_AMOUNT, SMALL_AMOUNT, TIMEOUT_SECONDS, is_large, is_small
from blockpulse.operators.ordered import MICROS, bucket_micros, first_at_or_after, previous_in_key, spread, time_bucket, with_context
from blockpulse.session import materialize

ANY_TIMER = "any_timer"
OWN_TIMER = "own_timer"
ALERT_COLUMNS = ["account_id", "seq", "ts", "amount"]


def dedup_by_seq(txns: DataFrame, number: int | None = None) -> DataFrame:
    """One row per ``seq``; rows sharing a seq are exact redeliveries.  ``number`` is that of all rows, if known."""
    return spread(txns, "seq", counted=number).dropDuplicates(["seq"])


def _placed(txns: DataFrame, t_us: int) -> DataFrame:
    """Rows by ``(account, bucket)``, each bucket with the ``2T`` before it as context."""
    rows = txns.select("account_id", "seq", F.unix_micros("ts").alias("ts_us"), "amount")
    placed = with_context(rows, "ts_us", 2 * t_us, bucket_micros(2 * t_us / MICROS))
    return spread(placed, "account_id", "bucket", counted=txns)


def rule_steps(txns: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS) -> DataFrame:
    """Each distinct row with its previous row's amount and time, and the timers fired since then.

    Output columns: ``account_id, seq, ts, amount, ts_us, prev_amount,
    prev_ts_us, fired``; the last three are null when the previous row is more
    than ``2 * timeout`` earlier (it can then not alert).

    At row ``i`` as many timers have fired as there are rows up to ``ts(i) - T``.
    That count only ever grows along the account's rows, so a running frame keeps
    it, and its rise from one row to the next tells whether a timer fired between
    them.  All windows share one order, so each ``(account, bucket)`` is sorted
    once and holds nothing but its own rows.

    Redelivered rows (same seq) are exact copies and sit next to each other in
    ``(ts, seq)`` order.  A copy changes neither what the next row sees nor
    whether a timer fired, so copies are dropped at the end.
    """
    t_us = int(round(timeout_seconds * MICROS))
    part = Window.partitionBy("account_id", "bucket")
    ordered = part.orderBy("ts_us", "seq")
    due = part.orderBy("ts_us").rangeBetween(Window.unboundedPreceding, -t_us)
    before = {c: F.lag(c).over(ordered).alias(f"prev_{c}") for c in ("seq", "amount", "ts_us")}
    timed = _placed(txns, t_us).select("*", *before.values()).withColumn("timers", F.count(F.lit(1)).over(due))
    stepped = timed.withColumn("fired", F.col("timers") - F.lag("timers").over(ordered))
    # Which older rows share the bucket depends on the clock, so the gap decides.
    near = F.col("ts_us") - F.col("prev_ts_us") <= F.lit(2 * t_us)
    is_copy = F.coalesce(F.col("prev_seq") == F.col("seq"), F.lit(False))
    return stepped.where(~F.col("is_context") & ~is_copy).select(
        "account_id", "seq", F.timestamp_micros("ts_us").alias("ts"), "amount", "ts_us",
        *[F.when(near, F.col(c)).alias(c) for c in ("prev_amount", "prev_ts_us", "fired")],
    )


def flag_expiries(txns: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS) -> DataFrame:
    """Each distinct row with ``expiry_us``, the time of the first timer to fire after it, and its ``bucket``.

    The earliest time in ``(ts - T, ts]`` is the time of the first row at or
    after ``ts - T + 1us``.  Each row sends a probe to that instant; scanning
    rows and probes from the latest time backwards, a running
    ``last(ignorenulls)`` hands every probe the nearest row time at or after
    it.  This is a linear scan however many rows fall in ``T``, unlike a
    sliding ``min`` frame, which Spark recomputes per row.
    """
    t_us = int(round(timeout_seconds * MICROS))
    part = ["account_id", "bucket"]
    ordered = Window.partitionBy(*part).orderBy("ts_us", "seq")
    distinct = (
        _placed(txns, t_us).withColumn("_copy", F.coalesce(F.lag("seq").over(ordered) == F.col("seq"), F.lit(False)))
        .where(~F.col("_copy"))
        .drop("_copy")
    )
    carried = {"seq": "bigint", "amount": "double", "ts_us": "bigint", "is_context": "boolean"}
    row_mark = F.struct(
        F.col("ts_us").alias("at"),
        F.lit(0).alias("kind"),
        F.col("ts_us").alias("row_us"),
        *[F.lit(None).cast(t).alias(c) for c, t in carried.items()],
    )
    probe = F.struct(
        (F.col("ts_us") - F.lit(t_us - 1)).alias("at"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("bigint").alias("row_us"),
        *[F.col(c).alias(c) for c in carried],
    )
    marks = distinct.select(*part, F.explode(F.array(row_mark, probe)).alias("m")).select(*part, "m.*")
    backwards = Window.partitionBy(*part).orderBy(F.col("at").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    answered = marks.withColumn("first_us", F.last("row_us", ignorenulls=True).over(backwards))
    return answered.where((F.col("kind") == 1) & ~F.col("is_context")).select(
        "account_id", "seq", F.timestamp_micros("ts_us").alias("ts"), "amount", "ts_us", (F.col("first_us") + F.lit(t_us)).alias("expiry_us"), "bucket"
    )


def alert_condition(
    policy: str = ANY_TIMER,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> F.Column:
    """The alert predicate over the columns of :func:`rule_steps`."""
    pair = F.coalesce(is_small(F.col("prev_amount"), small) & is_large(F.col("amount"), large), F.lit(False))
    if policy == ANY_TIMER:
        live = F.col("fired") == 0
    elif policy == OWN_TIMER:
        live = F.col("ts_us") < F.col("prev_ts_us") + F.lit(int(round(timeout_seconds * MICROS)))
    else:
        raise ValueError(f"unknown timer policy {policy!r}")
    return pair & F.coalesce(live, F.lit(False))


def fraud_alerts(
    txns: DataFrame,
    policy: str = ANY_TIMER,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Alert rows (the triggering transaction) of the fraud rule; not deduplicated."""
    steps = rule_steps(txns, timeout_seconds)
    return steps.where(alert_condition(policy, small, large, timeout_seconds)).select(*ALERT_COLUMNS)


def fraud_flag_expiry(txns: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS, small: float = SMALL_AMOUNT) -> DataFrame:
    """Per transaction: does it set the small-amount flag, when does the flag lapse, and its predecessor."""
    steps = materialize(
        txns.sparkSession,
        flag_expiries(txns, timeout_seconds),
        "flag_steps",
    )
    with_prev = previous_in_key(
        steps,
        "account_id",
        ["ts_us", "seq"],
        ["seq"],
    )
    return with_prev.select(
        "seq",
        "account_id",
        "ts",
        F.coalesce(is_small(F.col("amount"), small), F.lit(False)).alias("flag_set"),
        F.timestamp_micros("expiry_us").alias("expires_at"),
        F.col("prev_seq"),
    )


def amount_flags(txns: DataFrame, small: float = SMALL_AMOUNT, large: float = LARGE_AMOUNT) -> DataFrame:
    """Mark each row (duplicates kept) as small and/or large."""
    return txns.select(
        "account_id",
        "seq",
        "amount",
        is_small(F.col("amount"), small).alias("is_small"),
        is_large(F.col("amount"), large).alias("is_large"),
    )


SWEEP_SMALL = [1.0, 5.0, 10.0]
SWEEP_LARGE = [100.0, 500.0, 1000.0]
SWEEP_TIMEOUTS = [60, 600, 86400]


def fraud_threshold_sweep(
    txns: DataFrame,
    smalls: list[float] = SWEEP_SMALL,
    larges: list[float] = SWEEP_LARGE,
    timeouts: list[int] = SWEEP_TIMEOUTS,
) -> DataFrame:
    """Alert volume of the any-timer rule over a grid of thresholds and timeouts.

    The small-then-large pairs of neighbouring rows do not depend on the
    timeout, so they are found once, with the loosest thresholds.  Each pair
    then asks, per timeout, for the earliest row still pending at its small
    row; one pass over the rows answers all of them.  Both steps work in hourly
    buckets whatever the timeout, so a busy account stays spread over tasks.
    """
    spark = txns.sparkSession
    ts_us = F.unix_micros("ts")
    rows = dedup_by_seq(txns).select("account_id", "seq", "amount", ts_us.alias("ts_us"), time_bucket(ts_us).alias("bucket"))
    rows = materialize(spark, rows, "sweep_rows")
    stepped = previous_in_key(rows, "account_id", ["ts_us", "seq"], ["amount", "ts_us"])
    pairs = stepped.where(is_small(F.col("prev_amount"), max(smalls)) & is_large(F.col("amount"), min(larges)))
    timeout_us = F.col("timeout_seconds") * F.lit(MICROS)
    asked = (
        pairs.select(
            "account_id", "amount", "prev_amount", "ts_us", "prev_ts_us",
            F.explode(F.array(*[F.lit(int(t)).cast("bigint") for t in timeouts])).alias("timeout_seconds"),
        )
        .where(F.col("ts_us") < F.col("prev_ts_us") + timeout_us)
        .withColumn("probe_us", F.col("prev_ts_us") - timeout_us + 1)
    )
    asked = materialize(spark, asked, "sweep_pairs")
    answered = first_at_or_after(rows, asked, "account_id", "ts_us", "probe_us", "pending_us")
    alerts = answered.where(F.col("ts_us") < F.col("pending_us") + timeout_us)
    grid = [(s, lg, t) for t in timeouts for s in smalls for lg in larges]
    per_account = alerts.groupBy("account_id").agg(
        *[
            F.count_if(
                is_small(F.col("prev_amount"), s) & is_large(F.col("amount"), lg) & (F.col("timeout_seconds") == t)
            ).alias(f"c{i}")
            for i, (s, lg, t) in enumerate(grid)
        ]
    )
    overall = per_account.agg(
        F.array(
            *[
                F.struct(
                    F.lit(float(s)).alias("small"),
                    F.lit(float(lg)).alias("large"),
                    F.lit(int(t)).cast("bigint").alias("timeout_seconds"),
                    F.coalesce(F.sum(f"c{i}"), F.lit(0)).cast("bigint").alias("alerts"),
                    F.count_if(F.col(f"c{i}") > 0).alias("accounts"),
                )
                for i, (s, lg, t) in enumerate(grid)
            ]
        ).alias("grid")
    )
    return overall.select(F.explode("grid").alias("r")).select("r.*")

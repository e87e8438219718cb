"""Account-transaction hygiene, profiles and fraud-report scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockpulse.functions.values import LARGE_AMOUNT, SMALL_AMOUNT, is_large, is_readable, is_small, lower_ascii
from blockpulse.operators.fraud import ANY_TIMER, OWN_TIMER, alert_condition, dedup_by_seq, rule_steps
from blockpulse.operators.ordered import (
    MICROS,
    bucket_micros,
    max_before,
    range_buckets,
    with_context,
)
from blockpulse.session import materialize

NULL_AMOUNT = "null_amount"
NAN_AMOUNT = "nan_amount"


def account_txn_scan(txns: DataFrame) -> DataFrame:
    """The alert job's input: one row per seq, amounts kept as they are."""
    return dedup_by_seq(txns).select("account_id", "ts", "seq", "amount")


def quarantine_reason(amount: F.Column) -> F.Column:
    return F.when(amount.isNull(), F.lit(NULL_AMOUNT)).when(F.isnan(amount), F.lit(NAN_AMOUNT))


def account_txn_quarantine(txns: DataFrame) -> DataFrame:
    """Distinct rows whose amount cannot be judged (null or NaN), with a reason."""
    d = dedup_by_seq(txns)
    return d.select("seq", "account_id", "ts", quarantine_reason(F.col("amount")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def clean_account_txns(txns: DataFrame) -> DataFrame:
    """Distinct rows with a readable amount: the complement of the quarantine."""
    return dedup_by_seq(txns).where(is_readable(F.col("amount"))).select("account_id", "ts", "seq", "amount")


def dedup_account_txns(txns: DataFrame) -> DataFrame:
    """Seq values delivered more than once, with their copy count."""
    return (
        txns.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.any_value("account_id").alias("account_id"))
        .where(F.col("copies") >= 2)
        .select("seq", "account_id", "copies")
    )


def late_account_rows(txns: DataFrame) -> DataFrame:
    """Rows whose time is earlier than the latest time seen before them in seq order.

    The running maximum over the whole table is computed per range of seq
    values and carried across ranges, so no task holds the whole table.
    """
    d = dedup_by_seq(txns).select("seq", "account_id", "ts", F.unix_micros("ts").alias("ts_us"))
    bucketed = range_buckets(d, "seq")
    with_max = max_before(bucketed, ["seq"], "ts_us", "max_us_before")
    late = with_max.where(F.col("ts_us") < F.col("max_us_before"))
    return late.select(
        "seq",
        "account_id",
        "ts",
        F.timestamp_micros("max_us_before").alias("max_ts_before"),
        ((F.col("max_us_before") - F.col("ts_us")) / F.lit(float(MICROS))).alias("lag_seconds"),
    )


def account_sessions(txns: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions per account, split by more than ``gap_seconds`` of silence.

    A row starts a session when no row of the account lies within the gap
    before it, which needs only ``gap`` of context per time bucket.  Each row
    then belongs to the latest start at or before it; starts are carried
    across buckets from a one-row-per-bucket summary, so long sessions and hot
    accounts stay spread over many tasks.  The per-session sums are
    map-side-combined aggregates.
    """
    gap_us = gap_seconds * MICROS
    d = dedup_by_seq(txns).select("account_id", "seq", "ts", "amount", F.unix_micros("ts").alias("ts_us"))
    placed = with_context(d, "ts_us", gap_us, bucket_micros(gap_seconds))
    w = Window.partitionBy("account_id", "bucket").orderBy("ts_us", "seq")
    marked = placed.withColumn("_prev_us", F.lag("ts_us").over(w)).where(~F.col("is_context"))
    marked = marked.withColumn(
        "_start", F.when(F.col("_prev_us").isNull() | (F.col("ts_us") - F.col("_prev_us") > gap_us), F.struct("ts_us", "seq"))
    )
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = materialize(txns.sparkSession, marked.withColumn("_in", F.max("_start").over(upto)), "session_marks")
    starts = inside.groupBy("account_id", "bucket").agg(F.max("_in").alias("_bstart"))
    wb = Window.partitionBy("account_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = starts.select("account_id", "bucket", F.max("_bstart").over(wb).alias("_carry"))
    joined = inside.join(carried, ["account_id", "bucket"], "inner")
    keyed = joined.withColumn("session", F.coalesce(F.col("_in"), F.col("_carry")))
    readable = is_readable(F.col("amount"))
    sessions = keyed.groupBy("account_id", "session").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(F.when(readable, F.col("amount"))), F.lit(0.0)).alias("total_amount"),
        F.max(F.when(readable, F.col("amount"))).alias("max_amount"),
    )
    return sessions.select(
        "account_id",
        F.timestamp_micros(F.col("session.ts_us")).alias("session_start"),
        "session_end",
        "txn_count",
        "total_amount",
        "max_amount",
    )


def alerts_by_hour(alerts: DataFrame) -> DataFrame:
    """Alert rows and distinct alerted accounts per UTC hour of the alert row."""
    return alerts.groupBy(F.date_trunc("hour", F.col("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("account_id").alias("accounts")
    )


def account_activity_summary(
    txns: DataFrame, alerts: DataFrame, small: float = SMALL_AMOUNT, large: float = LARGE_AMOUNT
) -> DataFrame:
    """Per-account profile: activity span, small/large/unreadable counts and alerts."""
    d = dedup_by_seq(txns)
    readable = is_readable(F.col("amount"))
    profile = d.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(is_small(F.col("amount"), small), True)).alias("small_count"),
        F.count(F.when(is_large(F.col("amount"), large), True)).alias("large_count"),
        F.count(F.when(~readable, True)).alias("unreadable_count"),
        F.coalesce(F.sum(F.when(readable, F.col("amount"))), F.lit(0.0)).alias("total_amount"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    per_account = alerts.groupBy("account_id").agg(F.count(F.lit(1)).alias("alerts"))
    joined = profile.join(per_account, "account_id", "left")
    return joined.select(
        "account_id",
        "txn_count",
        "small_count",
        "large_count",
        "unreadable_count",
        "total_amount",
        "first_ts",
        "last_ts",
        F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint").alias("alerts"),
    )


def normalise_reason(reason: F.Column) -> F.Column:
    """Trim white space and lower-case ASCII letters; empty becomes null."""
    cleaned = lower_ascii(F.regexp_replace(reason, r"^\s+|\s+$", ""))
    return F.when(cleaned != "", cleaned)


def chargeback_labels(chargebacks: DataFrame, txns: DataFrame) -> DataFrame:
    """One fraud label per reported transaction that exists in the account feed.

    Reports are few beside the transactions.  So the reports are the side held in
    memory, all transactions only pass by, and redeliveries are removed among the
    reported ones.
    """
    per_seq = chargebacks.groupBy("seq").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("reported_at").alias("first_reported_at"),
        F.min_by("reason", F.struct("reported_at", "case_id")).alias("reason"),
    )
    joined = txns.select("seq", "account_id").join(per_seq.hint("shuffle_hash"), "seq").dropDuplicates(["seq"])
    return joined.select(
        "seq", "account_id", "reports", "first_reported_at", normalise_reason(F.col("reason")).alias("reason")
    )


def rule_alert_precision(txns: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Alerts, confirmed alerts, precision and recall of both timer policies.

    One pass of the rule serves both policies: each row carries both alert
    conditions, and one aggregate counts alerts and confirmed alerts of each.
    """
    positives = chargeback_labels(chargebacks, txns).select("seq", F.lit(True).alias("positive"))
    positives = materialize(txns.sparkSession, positives, "reported_seqs")  # counted and joined
    steps = rule_steps(txns).select(
        "seq",
        alert_condition(ANY_TIMER).alias("any_timer"),
        alert_condition(OWN_TIMER).alias("own_timer"),
    ).where(F.col("any_timer") | F.col("own_timer"))
    scored = steps.join(positives, "seq", "left")
    hit = F.coalesce(F.col("positive"), F.lit(False))
    counts = scored.agg(
        *[
            agg
            for policy in (ANY_TIMER, OWN_TIMER)
            for agg in (
                F.count(F.when(F.col(policy), True)).alias(f"{policy}_alerts"),
                F.count(F.when(F.col(policy) & hit, True)).alias(f"{policy}_confirmed"),
            )
        ]
    )
    rows = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(policy).alias("policy"),
                        F.col(f"{policy}_alerts").alias("alerts"),
                        F.col(f"{policy}_confirmed").alias("confirmed"),
                    )
                    for policy in (ANY_TIMER, OWN_TIMER)
                ]
            )
        ).alias("r")
    ).select("r.*")
    # The number of positives is one scalar; it travels to the plan as a literal.
    n_pos = positives.count()
    return rows.select(
        "policy",
        "alerts",
        "confirmed",
        F.when(F.col("alerts") > 0, F.col("confirmed") / F.col("alerts")).cast("double").alias("precision"),
        (F.col("confirmed") / F.lit(n_pos) if n_pos else F.lit(None)).cast("double").alias("recall"),
    )


def approx_distinct_accounts(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per UTC hour of transaction time."""
    return txns.groupBy(F.date_trunc("hour", F.col("ts")).alias("hour_start")).agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("est_accounts")
    )

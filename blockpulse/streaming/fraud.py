"""The fraud alert job on account transactions arriving as a stream.

Rows may arrive up to hours behind their own time, and a late row placed
between a small and a large transaction cancels an alert already raised.  So
the job keeps each account's recent rows as state and recomputes alerts in
the time range a batch can affect:

* every batch appends its new rows (a seq seen before is skipped) to a
  history table partitioned by hour, the job's state;
* a row at time ``x`` can only change alerts of rows in ``[x, x + 2T]``, so
  the hours holding those rows are recomputed from the history of those hours
  plus ``2T`` before them (partition pruning keeps this to a few hours);
* the alert table is partitioned by hour too, and the recomputed hours
  replace their partitions (dynamic partition overwrite).

Each step is idempotent, so a batch replayed after a failure or a restart
from the checkpoint rewrites the same partitions: nothing is lost or
repeated.  A batch reads only the hours that its own rows touch, however far
apart they are, so idle accounts take no part in it; their history stays in the
table, since a row may arrive late by any margin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockpulse.functions.values import LARGE_AMOUNT, SMALL_AMOUNT, TIMEOUT_SECONDS
from blockpulse.operators.fraud import ALERT_COLUMNS, ANY_TIMER, alert_condition, dedup_by_seq, rule_steps
from blockpulse.session import configure, fresh_dir, read_existing
from blockpulse.sources.tables import ACCOUNT_TXN_SCHEMA
from blockpulse.streaming.common import read_stream, run_to_end, start

ACCOUNT_TABLE = "account_txns"
HOUR = "hour"
HOUR_US = 3600 * 1_000_000


def _hour_of(ts_us: F.Column) -> F.Column:
    return F.floor(ts_us / F.lit(HOUR_US)).cast("bigint")


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    history_dir: str,
    alerts_dir: str,
    policy: str = ANY_TIMER,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> None:
    """Fold one micro-batch of account rows into the history and alert tables."""
    t_us = int(round(timeout_seconds * 1_000_000))
    rows = dedup_by_seq(batch).select(*ALERT_COLUMNS, _hour_of(F.unix_micros("ts")).alias(HOUR))
    reach = F.sequence(F.col(HOUR), _hour_of(F.unix_micros("ts") + F.lit(2 * t_us)))
    touched = [r[0] for r in rows.select(F.explode(reach)).distinct().collect()]
    if not touched:
        return
    before = -(-2 * t_us // HOUR_US)
    needed = sorted({hour - i for hour in touched for i in range(before + 1)})

    history = read_existing(spark, history_dir)
    if history is not None:
        seen = history.where(F.col(HOUR).isin(touched)).select("seq")
        new_rows = rows.join(seen, "seq", "left_anti")
    else:
        new_rows = rows
    new_rows.write.mode("append").partitionBy(HOUR).parquet(history_dir)

    recent = spark.read.parquet(history_dir).where(F.col(HOUR).isin(needed))
    steps = rule_steps(recent.select(*ALERT_COLUMNS), timeout_seconds)
    alerts = steps.where(alert_condition(policy, small, large, timeout_seconds)).select(
        *ALERT_COLUMNS, _hour_of(F.col("ts_us")).alias(HOUR)
    )
    hours = spark.createDataFrame([(hour,) for hour in touched], f"{HOUR} bigint")
    affected = alerts.where(F.col(HOUR).isin(touched))
    # Hours that lost all their alerts still need their partition replaced:
    # an empty placeholder row per hour (seq null) marks them and is filtered on read.
    placeholders = hours.join(affected.select(HOUR).distinct(), HOUR, "left_anti").select(
        F.lit(None).cast("bigint").alias("account_id"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("double").alias("amount"),
        HOUR,
    )
    (
        affected.unionByName(placeholders)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(HOUR)
        .parquet(alerts_dir)
    )


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """The alert table: one row per alert."""
    table = read_existing(spark, alerts_dir)
    if table is None:
        return spark.createDataFrame([], "account_id bigint, seq bigint, ts timestamp, amount double")
    return table.where(F.col("seq").isNotNull()).select(*ALERT_COLUMNS)


def fraud_detection_stream(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream ``account_txns*.parquet`` files of ``folder`` through the fraud rule.

    State and output live under ``out_dir``: ``history`` (rows seen),
    ``alerts`` (the alert table) and ``_checkpoints``.  Returns the alert
    table once all available input is consumed.
    """
    out_dir = out_dir or fresh_dir(spark, "fraud_detection_stream")
    configure(spark)
    source = read_stream(spark, folder, ACCOUNT_TABLE, ACCOUNT_TXN_SCHEMA, max_files)
    history_dir = f"{out_dir}/history"
    alerts_dir = f"{out_dir}/alerts"

    def fold(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, history_dir, alerts_dir)

    q = start(source, f"{out_dir}/_checkpoints/fraud", batch_fn=fold, every=every)
    run_to_end([q])
    return read_alerts(spark, alerts_dir)

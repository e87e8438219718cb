"""Runnable account and fraud queries over a folder holding ``account_txns`` and ``chargebacks``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockpulse.functions.values import LARGE_AMOUNT, SMALL_AMOUNT, TIMEOUT_SECONDS
from blockpulse.operators import accounts, fraud, model, velocity
from blockpulse.session import configure, fresh_dir, table_path
from blockpulse.sinks.alerts import AlertTable
from blockpulse.sources import read_account_txns, read_chargebacks

ACCOUNT_TABLE = "account_txns"
CHARGEBACK_TABLE = "chargebacks"


def account_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account transactions table, schema-checked."""
    return read_account_txns(configure(spark), table_path(tables_dir, ACCOUNT_TABLE))


def chargeback_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud reports table, schema-checked."""
    return read_chargebacks(configure(spark), table_path(tables_dir, CHARGEBACK_TABLE))


def fraud_detection(
    spark: SparkSession,
    tables_dir: str,
    alerts_dir: str | None = None,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """The fraud job: read transactions, apply the any-timer rule, append alerts to the alert table."""
    out = alerts_dir or fresh_dir(spark, "fraud_alerts")
    alerts = fraud.fraud_alerts(account_rows(spark, tables_dir), fraud.ANY_TIMER, small, large, timeout_seconds)
    alerts.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def fraud_alerts_own_timer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts when only the small transaction's own timer may cancel the pair."""
    return fraud.fraud_alerts(account_rows(spark, tables_dir), fraud.OWN_TIMER)


def fraud_flag_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: whether it sets the small-amount flag and when that flag lapses."""
    return fraud.fraud_flag_expiry(account_rows(spark, tables_dir))


def amount_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small and large marks of every account transaction."""
    return fraud.amount_flags(account_rows(spark, tables_dir))


def fraud_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert volume of the rule over a grid of thresholds and timeouts."""
    return fraud.fraud_threshold_sweep(account_rows(spark, tables_dir))


def account_txn_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account transactions with a checked schema, one row per seq."""
    return accounts.account_txn_scan(account_rows(spark, tables_dir))


def account_txn_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine and clean tables; return the quarantine."""
    out = out_dir or fresh_dir(spark, "account_txn_quarantine")
    rows = account_rows(spark, tables_dir)
    accounts.account_txn_quarantine(rows).write.mode("overwrite").parquet(f"{out}/quarantine")
    accounts.clean_account_txns(rows).write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine")


def dedup_account_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seq values delivered more than once."""
    return accounts.dedup_account_txns(account_rows(spark, tables_dir))


def late_account_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that arrived out of time order, with their lag."""
    return accounts.late_account_rows(account_rows(spark, tables_dir))


def account_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per account, split by 30 minutes of silence."""
    return accounts.account_sessions(account_rows(spark, tables_dir))


def alerts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly alert volume of the fraud rule."""
    return accounts.alerts_by_hour(fraud.fraud_alerts(account_rows(spark, tables_dir)))


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account profile: span, small/large/unreadable counts and alerts."""
    rows = account_rows(spark, tables_dir)
    return accounts.account_activity_summary(rows, fraud.fraud_alerts(rows))


def chargeback_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean fraud label per reported transaction."""
    return accounts.chargeback_labels(chargeback_rows(spark, tables_dir), account_rows(spark, tables_dir))


def rule_alert_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of both timer policies against fraud reports."""
    return accounts.rule_alert_precision(account_rows(spark, tables_dir), chargeback_rows(spark, tables_dir))


def approx_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active accounts per hour."""
    return accounts.approx_distinct_accounts(account_rows(spark, tables_dir))


def chargeback_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud scores for transactions after the training cut-off."""
    rows = account_rows(spark, tables_dir)
    labels = accounts.chargeback_labels(chargeback_rows(spark, tables_dir), rows).select("seq")
    return model.chargeback_fraud_model(rows, labels)


def merge_alert_run(spark: SparkSession, txns: DataFrame, table_dir: str) -> DataFrame:
    """Run the fraud rule over ``txns`` and merge the alerts into the alert table at ``table_dir``.

    Alerts are upserted on seq and alerts of covered rows that the run no
    longer produces are deleted, so re-runs over the same or grown input leave
    each alert exactly once.  Returns the table after the merge.
    """
    table = AlertTable(configure(spark), table_dir)
    table.merge(txns, fraud.fraud_alerts(txns))
    return table.current()


def account_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: how often and how much its account paid in the hour and day before."""
    return velocity.account_velocity(account_rows(spark, tables_dir))

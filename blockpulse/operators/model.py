"""A fraud score for account transactions learnt from confirmed reports.

Features use only what is known at a transaction's own time: its amount, its
account's previous transaction (amount and gap, within a bounded lookback
computed per time bucket), and the account's confirmed-fraud rate among
training rows (leave-one-out for the training rows themselves).  A logistic
regression from Spark ML is fitted on rows before the cut-off and scores the
rows at or after it; training and scoring are both distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockpulse.functions.values import LARGE_AMOUNT, SMALL_AMOUNT
from blockpulse.operators.fraud import rule_steps
from blockpulse.session import materialize

# Rows before this instant train the model; rows at or after it are scored.
DEFAULT_CUTOFF = dt.datetime(2026, 5, 4, 16, 0, tzinfo=dt.timezone.utc)
LOOKBACK_SECONDS = 600

FEATURES = [
    "log_amount",
    "is_large",
    "is_small",
    "unreadable",
    "prev_small",
    "prev_small_recent",
    "prev_gap_log",
    "account_rate",
]


def _features(txns: DataFrame, labels: DataFrame) -> DataFrame:
    steps = rule_steps(txns, LOOKBACK_SECONDS)
    amount = F.col("amount")
    readable = amount.isNotNull() & ~F.isnan(amount)
    safe = F.when(readable, amount).otherwise(F.lit(0.0))
    prev = F.col("prev_amount")
    prev_small = F.coalesce(prev.isNotNull() & ~F.isnan(prev) & (prev < SMALL_AMOUNT), F.lit(False))
    gap_s = (F.col("ts_us") - F.col("prev_ts_us")) / F.lit(1e6)
    labelled = steps.join(labels.select("seq", F.lit(1.0).alias("label")), "seq", "left").fillna(0.0, ["label"])
    return labelled.select(
        "seq",
        "account_id",
        "ts",
        "label",
        F.log1p(F.abs(safe)).alias("log_amount"),
        F.when(readable & (amount > LARGE_AMOUNT), 1.0).otherwise(0.0).alias("is_large"),
        F.when(readable & (amount < SMALL_AMOUNT), 1.0).otherwise(0.0).alias("is_small"),
        F.when(readable, 0.0).otherwise(1.0).alias("unreadable"),
        F.when(prev_small, 1.0).otherwise(0.0).alias("prev_small"),
        F.when(prev_small & (gap_s < 60), 1.0).otherwise(0.0).alias("prev_small_recent"),
        F.log1p(F.coalesce(gap_s, F.lit(float(2 * LOOKBACK_SECONDS)))).alias("prev_gap_log"),
    )


def chargeback_fraud_model(
    txns: DataFrame, labels: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Scores in [0, 1] for every distinct transaction at or after ``cutoff``.

    ``labels`` holds the seq of confirmed fraud (one row per seq).
    """
    # Account history, fitting and scoring all read the features.
    rows = materialize(txns.sparkSession, _features(txns, labels), "fraud_features")
    is_train = F.col("ts") < F.lit(cutoff)
    history = rows.where(is_train).groupBy("account_id").agg(
        F.sum("label").alias("acc_pos"), F.count(F.lit(1)).alias("acc_n")
    )
    with_hist = rows.join(history, "account_id", "left").fillna(0.0, ["acc_pos"]).fillna(0, ["acc_n"])
    own_pos = F.when(is_train, F.col("label")).otherwise(F.lit(0.0))
    own_n = F.when(is_train, F.lit(1)).otherwise(F.lit(0))
    # Laplace-smoothed rate of the account's other training rows.
    rate = (F.col("acc_pos") - own_pos + F.lit(0.01)) / (F.col("acc_n") - own_n + F.lit(1.0))
    prepared = with_hist.withColumn("account_rate", rate)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(prepared)
    train = assembled.where(is_train)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100).fit(train)
    scored = model.transform(assembled.where(~is_train))
    return scored.select(
        "seq", "account_id", vector_to_array("probability")[1].cast("double").alias("score")
    )

"""The fraud rule against hand cases and a sequential model."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from blockpulse.operators import accounts, fraud, ordered
from blockpulse.plans import fraud as fraud_plans

from fraud_model import any_timer_alerts, flag_expiry, own_timer_alerts

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
US = 1_000_000

# (account, [(seconds, amount), ...], any_timer alert times, own_timer alert times)
CASES = [
    (1, [(0, 0.5), (10, 600)], [10], [10]),
    (2, [(0, 1.0), (10, 600)], [], []),
    (3, [(0, 0.5), (10, 500)], [], []),
    (4, [(0, 0.5), (5, 20), (10, 600)], [], []),
    (5, [(0, 0.5), (61, 600)], [], []),
    (6, [(0, 0.5), (60, 600)], [], []),
    (7, [(0, 20), (50, 0.5), (70, 600)], [], [70]),
    (8, [(0, 0.5), (50, 0.5), (70, 600)], [], [70]),
    (9, [(0, 0.5), (5, 600), (10, 700)], [5], [5]),
    (10, [(0, 0.5), (5, 600), (10, 0.2), (15, 700)], [5, 15], [5, 15]),
    (11, [(0, -3), (10, 600)], [10], [10]),
    (12, [(0, 20), (61, 0.5), (70, 600)], [70], [70]),
    (13, [(0, 0.5)], [], []),
    (14, [(5, 600)], [], []),
    (15, [(0, 0.5), (5, float("nan")), (10, 600)], [], []),
    (16, [(0, 0.5), (0, 600)], [0], [0]),
]


def hand_rows():
    rows, seq = [], 0
    for account, events, _, _ in CASES:
        for seconds, amount in events:
            seq += 1
            rows.append((account, T0 + dt.timedelta(seconds=seconds), seq, float(amount)))
    return rows


def epoch_us(ts):
    """Microseconds since the epoch of an aware or naive (local-time) datetime."""
    return int(round(ts.timestamp() * US))


def frame(spark, rows):
    return spark.createDataFrame(rows, "account_id bigint, ts timestamp, seq bigint, amount double")


@pytest.mark.parametrize("policy,index", [(fraud.ANY_TIMER, 2), (fraud.OWN_TIMER, 3)])
def test_hand_cases(spark, policy, index):
    got = fraud.fraud_alerts(frame(spark, hand_rows()), policy).collect()
    by_account = {}
    for r in got:
        by_account.setdefault(r.account_id, []).append((epoch_us(r.ts) - epoch_us(T0)) // US)
    for case in CASES:
        assert sorted(by_account.get(case[0], [])) == case[index], case


def random_rows(n=4000, seed=7):
    """Made-up account rows: one hot account, ties, boundary amounts, NaN and null."""
    rng = random.Random(seed)
    amounts = [0.5, 0.99, 1.0, 500.0, 500.01, 650.0, 20.0, -3.0, 0.0, float("nan"), None]
    rows = []
    for seq in range(1, n + 1):
        account = 1 if rng.random() < 0.4 else rng.randint(2, 30)
        seconds = rng.choice([rng.randint(0, 3 * 3600), rng.randint(0, 200)]) + rng.choice([0, 0.5])
        rows.append((account, T0 + dt.timedelta(seconds=seconds), seq, rng.choice(amounts)))
    rows += rows[:50]  # redeliveries: exact copies of earlier rows
    return rows


def as_us(rows):
    return [(a, epoch_us(ts), s, x) for a, ts, s, x in rows]


@pytest.mark.parametrize("timeout", [60, 900])
def test_matches_sequential_model_on_random_rows(spark, timeout):
    rows = random_rows()
    df = frame(spark, rows)
    any_got = {r.seq for r in fraud.fraud_alerts(df, fraud.ANY_TIMER, timeout_seconds=timeout).collect()}
    own_got = {r.seq for r in fraud.fraud_alerts(df, fraud.OWN_TIMER, timeout_seconds=timeout).collect()}
    assert any_got == any_timer_alerts(as_us(rows), timeout_us=timeout * US)
    assert own_got == own_timer_alerts(as_us(rows), timeout_us=timeout * US)
    assert any_got <= own_got


def test_flag_expiry_matches_model(spark):
    rows = random_rows(1500, seed=3)
    got = fraud.fraud_flag_expiry(frame(spark, rows)).collect()
    model = flag_expiry(as_us(rows))
    assert len(got) == len(model)
    for r in got:
        expiry_us, prev = model[r.seq]
        assert epoch_us(r.expires_at) == expiry_us
        assert r.prev_seq == prev


def test_fraud_detection_on_table_matches_model(spark, sf001):
    rows = fraud_plans.account_rows(spark, sf001).collect()
    plain = [(r.account_id, r.ts, r.seq, r.amount) for r in rows]
    got = {r.seq for r in fraud_plans.fraud_detection(spark, sf001).collect()}
    assert got == any_timer_alerts(as_us(plain))
    own = {r.seq for r in fraud_plans.fraud_alerts_own_timer(spark, sf001).collect()}
    assert got <= own


def test_threshold_sweep_matches_rule(spark):
    rows = random_rows(1500, seed=5)
    df = frame(spark, rows)
    sweep = {(r.small, r.large, r.timeout_seconds): (r.alerts, r.accounts) for r in fraud.fraud_threshold_sweep(df).collect()}
    assert len(sweep) == 27
    for (small, large, timeout), (alerts, accounts) in sweep.items():
        expected = any_timer_alerts(as_us(rows), small, large, timeout * US)
        assert alerts == len(expected)
        owners = {r[0] for r in rows if r[2] in expected}
        assert accounts == len(owners)


def test_amount_flags_null_and_nan(spark):
    rows = [(1, T0, 1, None), (1, T0, 2, float("nan")), (1, T0, 3, 1.0), (1, T0, 4, 500.0), (1, T0, 5, 0.0)]
    got = {r.seq: (r.is_small, r.is_large) for r in fraud.amount_flags(frame(spark, rows)).collect()}
    assert got == {1: (None, None), 2: (False, False), 3: (False, False), 4: (False, False), 5: (True, False)}
    assert not math.isnan(0.0)


def test_threshold_sweep_over_several_days(spark):
    # Made-up rows with quiet hours, so that pending rows lie many buckets back.
    rng = random.Random(11)
    rows = [
        (rng.choice([1, 1, 2]), T0 + dt.timedelta(seconds=rng.randint(0, 5 * 86400)), seq, rng.choice([0.5, 0.5, 650.0, 20.0]))
        for seq in range(60)
    ]
    sweep = fraud.fraud_threshold_sweep(frame(spark, rows), [1.0], [500.0], [86400, 3600]).collect()
    got = {r.timeout_seconds: r.alerts for r in sweep}
    assert got == {t: len(any_timer_alerts(as_us(rows), timeout_us=t * US)) for t in (86400, 3600)}
    assert got[86400] > 0


@pytest.mark.parametrize("first_minute", [0, 30])
def test_previous_row_depends_on_the_gap_alone(spark, first_minute):
    times = [T0 + dt.timedelta(minutes=first_minute + m) for m in (0, 20, 65)]
    rows = [(1, ts, seq, 5.0) for seq, ts in enumerate(times)]
    steps = fraud.rule_steps(frame(spark, rows), timeout_seconds=600).orderBy("seq").collect()
    assert [r.prev_amount for r in steps] == [None, 5.0, None]


def test_copies_neither_hide_nor_repeat_an_alert(spark):
    # With these thresholds one amount is both small and large, so a copy must not pair with its own row.
    rows = [(1, T0, 1, 5.0), (1, T0, 1, 5.0), (1, T0 + dt.timedelta(seconds=1), 2, 5.0), (1, T0 + dt.timedelta(seconds=1), 2, 5.0)]
    for policy in (fraud.ANY_TIMER, fraud.OWN_TIMER):
        assert [r.seq for r in fraud.fraud_alerts(frame(spark, rows), policy, small=10.0, large=1.0).collect()] == [2]


def test_more_rows_make_more_tasks_not_larger_ones(spark):
    rows = spark.range(1_200_000).select(
        (F.col("id") % 5000).alias("account_id"), F.timestamp_seconds("id").alias("ts"), F.col("id").alias("seq"), F.lit(0.5).alias("amount")
    )
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        for dealt in (fraud.dedup_by_seq(rows), fraud.rule_steps(rows)):
            shares = dealt.withColumn("task", F.spark_partition_id()).groupBy("task").count()
            assert shares.agg(F.max("count")).first()[0] < 600_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


@pytest.mark.parametrize("dealt", [fraud.dedup_by_seq, fraud.rule_steps])
def test_tasks_are_not_merged_into_larger_ones(spark, monkeypatch, dealt):
    monkeypatch.setattr(ordered, "TASK_ROWS", 2_500)
    rows = spark.range(20_000).select(
        (F.col("id") % 5000).alias("account_id"), F.timestamp_seconds("id").alias("ts"), F.col("id").alias("seq"), F.lit(0.5).alias("amount")
    )
    shares = dealt(rows).withColumn("task", F.spark_partition_id()).groupBy("task").count()
    assert shares.agg(F.max("count")).first()[0] < 5_000


def test_only_reported_transactions_are_grouped_for_labels(spark):
    """Redelivered and unknown seqs, made up; the memory to label them must not follow the number of transactions."""
    txns = spark.createDataFrame([(7, s, T0, 1.0) for s in (1, 1, 2, 3, 3, 4)], "account_id long, seq long, ts timestamp, amount double")
    reports = spark.createDataFrame([(1, 1, T0, " Theft "), (2, 3, T0, None), (3, 3, T0, "x"), (4, 9, T0, "x")], "case_id long, seq long, reported_at timestamp, reason string")
    labels = accounts.chargeback_labels(reports, txns)
    assert sorted((r.seq, r.account_id, r.reports, r.reason) for r in labels.collect()) == [(1, 7, 1, "theft"), (3, 7, 2, None)]
    query = labels._jdf.queryExecution()
    plan = query.optimizedPlan().toString()
    assert plan.index("Aggregate [seq") < plan.index("Join Inner")
    assert "SortMergeJoin" not in query.executedPlan().toString()

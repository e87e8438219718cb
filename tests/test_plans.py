"""Physical plans: no Python in batch operators, pruned scans, the parse evaluated once."""

import pytest

from blockpulse.operators import decode, fraud
from blockpulse.plans import fraud as fraud_plans
from blockpulse.plans import ledger as ledger_plans

BATCH = {
    "block_value_total": ledger_plans.block_value_total,
    "block_value_changelog": ledger_plans.block_value_changelog,
    "decode_transactions": ledger_plans.decode_transactions,
    "address_value_totals": ledger_plans.address_value_totals,
    "fraud_detection": fraud_plans.fraud_alerts_own_timer,
    "fraud_flag_expiry": fraud_plans.fraud_flag_expiry,
    "account_sessions": fraud_plans.account_sessions,
    "late_account_rows": fraud_plans.late_account_rows,
}


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = physical(BATCH[name](spark, sf0001))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_feed_scan_reads_only_the_body_and_parses_once(spark, sf0001):
    plan = physical(ledger_plans.block_value_total(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<body:string>" in line for line in scans)
    assert plan.count("parseJson") == 2  # one parse per feed


def test_fraud_rule_shuffles_once(spark, sf0001):
    plan = physical(fraud_plans.fraud_alerts_own_timer(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_fraud_rule_sorts_once(spark, sf0001):
    # Every further sort would hold a task's rows in memory once more.
    rows = fraud_plans.account_rows(spark, sf0001)
    for policy in (fraud.ANY_TIMER, fraud.OWN_TIMER):
        assert physical(fraud.fraud_alerts(rows, policy)).count("Sort [") == 1


def test_events_and_oversize_events_come_from_one_framing(spark, sf0001):
    frames = ledger_plans.head_frames(spark, sf0001), ledger_plans.txn_frames(spark, sf0001)
    assert physical(decode.decode_rejects(*frames)).count("FileScan parquet") == 2
    assert physical(decode.classify_events(frames[1], "txn")).count("FileScan parquet") == 1

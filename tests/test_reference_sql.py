"""Queries compared with their reference SQL run in DuckDB over the same tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from blockpulse.plans import fraud as fraud_plans
from blockpulse.plans import jobs
from blockpulse.plans import ledger as ledger_plans
from blockpulse.plans.sql import reference_sql
from blockpulse.streaming import fraud as fraud_stream
from blockpulse.streaming import ledger as ledger_stream

TABLES = ("head_frames", "txn_frames", "account_txns", "chargebacks")

QUERIES = {
    "fraud_detection": fraud_plans.fraud_detection,
    "fraud_alerts_own_timer": fraud_plans.fraud_alerts_own_timer,
    "amount_flags": fraud_plans.amount_flags,
    "account_txn_scan": fraud_plans.account_txn_scan,
    "dedup_account_txns": fraud_plans.dedup_account_txns,
    "account_txn_quarantine": fraud_plans.account_txn_quarantine,
    "chargeback_labels": fraud_plans.chargeback_labels,
    "fraud_flag_expiry": fraud_plans.fraud_flag_expiry,
    "late_account_rows": fraud_plans.late_account_rows,
    "account_sessions": fraud_plans.account_sessions,
    "fraud_threshold_sweep": fraud_plans.fraud_threshold_sweep,
    "alerts_by_hour": fraud_plans.alerts_by_hour,
    "account_activity_summary": fraud_plans.account_activity_summary,
    "rule_alert_precision": fraud_plans.rule_alert_precision,
    "sse_payloads": ledger_plans.sse_payloads,
    "oversize_frames": ledger_plans.oversize_frames,
    "decode_block_heads": ledger_plans.decode_block_heads,
    "decode_transactions": ledger_plans.decode_transactions,
    "decode_rejects": ledger_plans.decode_rejects,
    "contract_creations": ledger_plans.contract_creations,
    "value_to_decimal": ledger_plans.value_to_decimal,
    "txn_block_join": ledger_plans.txn_block_join,
    "block_value_total": ledger_plans.block_value_total,
    "ledger_analytics": jobs.ledger_analytics,
    "join_changelog": ledger_plans.join_changelog,
    "block_value_changelog": ledger_plans.block_value_changelog,
    "txn_count": ledger_plans.txn_count,
    "tumbling_count": ledger_plans.tumbling_count,
    "sliding_txn_count": ledger_plans.sliding_txn_count,
    "block_totals_by_hash": ledger_plans.block_totals_by_hash,
    "competing_blocks": ledger_plans.competing_blocks,
    "orphan_transactions": ledger_plans.orphan_transactions,
    "empty_blocks": ledger_plans.empty_blocks,
    "duplicate_deliveries": ledger_plans.duplicate_deliveries,
    "txn_reinclusion": ledger_plans.txn_reinclusion,
    "missing_parents": ledger_plans.missing_parents,
    "block_height_gaps": ledger_plans.block_height_gaps,
    "head_arrival_lag": ledger_plans.head_arrival_lag,
    "feed_connection_stats": ledger_plans.feed_connection_stats,
    "miner_block_counts": ledger_plans.miner_block_counts,
    "childless_blocks": ledger_plans.childless_blocks,
    "chain_segments": ledger_plans.chain_segments,
    "address_value_totals": ledger_plans.address_value_totals,
    "top_receivers": ledger_plans.top_receivers,
    "address_first_seen": ledger_plans.address_first_seen,
    "value_histogram": ledger_plans.value_histogram,
    "hourly_value_volume": ledger_plans.hourly_value_volume,
    "sse_payloads_stream": ledger_stream.sse_payloads_stream,
    "decode_transactions_stream": ledger_stream.decode_transactions_stream,
    "txn_block_join_stream": ledger_stream.txn_block_join_stream,
    "txn_count_stream": ledger_stream.txn_count_stream,
    "tumbling_count_stream": ledger_stream.tumbling_count_stream,
    "block_value_total_stream": ledger_stream.block_value_total_stream,
    "block_value_changelog_stream": ledger_stream.block_value_changelog_stream,
    "ledger_analytics_stream": ledger_stream.ledger_analytics_stream,
    "fraud_detection_stream": fraud_stream.fraud_detection_stream,
}


def normal(value):
    if isinstance(value, dt.datetime):
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return int(value)
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of(records, columns):
    return sorted((tuple(normal(r[c]) for c in columns) for r in records), key=repr)


def reference_rows(tables, name):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables}/{table}.parquet')")
    ref = con.execute(reference_sql(name))
    columns = [d[0] for d in ref.description]
    return columns, [dict(zip(columns, row)) for row in ref.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    columns, expected = reference_rows(tables, name)
    df = QUERIES[name](spark, tables)
    assert df.columns == columns
    got = [r.asDict() for r in df.collect()]
    assert rows_of(got, columns) == rows_of(expected, columns)


def test_sql_view_form_matches_reference_sql(spark, data_root):
    from blockpulse.plans import views

    tables = f"{data_root}/sf0.01"
    columns, expected = reference_rows(tables, "block_value_total_sql")
    got = [r.asDict() for r in views.block_value_total_sql(spark, tables).collect()]
    assert rows_of(got, columns) == rows_of(expected, columns)

"""Reference SQL (DuckDB dialect) stating what queries return.

Each file is named for what it computes and reads the tables as views named
after them (``head_frames``, ``txn_frames``, ``account_txns``,
``chargebacks``).  Ledger statements continue ``ledger_events.sql``, which
frames and strictly decodes both feeds into the CTEs ``events``,
``payloads``, ``decoded``, ``heads`` and ``txns``.  Alert statements start
from the fraud rule's alerts as the CTE ``alerts``.  Tests run the SQL with
DuckDB and compare its rows with the Spark query's.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent

# Query name -> file whose SQL stands alone.
STANDALONE = {
    "fraud_detection": "fraud_alerts_any_timer.sql",
    "fraud_alerts_own_timer": "fraud_alerts_own_timer.sql",
    "amount_flags": "amount_flags.sql",
    "account_txn_scan": "distinct_account_txns.sql",
    "dedup_account_txns": "redelivered_seqs.sql",
    "account_txn_quarantine": "unreadable_amounts.sql",
    "chargeback_labels": "chargeback_label_rows.sql",
    "fraud_flag_expiry": "flag_expiry_per_txn.sql",
    "late_account_rows": "out_of_order_rows.sql",
    "account_sessions": "activity_sessions.sql",
    "fraud_threshold_sweep": "alert_volume_grid.sql",
}

# Query name -> file continuing the ledger framing and decoding.
LEDGER = {
    "sse_payloads": "event_payloads.sql",
    "oversize_frames": "oversize_events.sql",
    "decode_block_heads": "accepted_heads.sql",
    "decode_transactions": "accepted_txns.sql",
    "decode_rejects": "rejected_events.sql",
    "contract_creations": "contract_creation_txns.sql",
    "value_to_decimal": "txn_values_as_integers.sql",
    "txn_block_join": "txn_head_pairs.sql",
    "block_value_total": "value_total_per_number.sql",
    "ledger_analytics": "value_total_per_number.sql",
    "join_changelog": "txn_head_pair_lines.sql",
    "block_value_changelog": "value_total_changes.sql",
    "txn_count": "accepted_txn_count.sql",
    "tumbling_count": "txns_per_16s_window.sql",
    "sliding_txn_count": "txns_per_sliding_minute.sql",
    "block_totals_by_hash": "distinct_txn_totals_per_hash.sql",
    "competing_blocks": "heights_with_rival_heads.sql",
    "orphan_transactions": "txns_without_head.sql",
    "empty_blocks": "heads_without_txns.sql",
    "duplicate_deliveries": "repeated_payloads.sql",
    "txn_reinclusion": "txns_in_several_blocks.sql",
    "missing_parents": "heads_with_unseen_parent.sql",
    "block_height_gaps": "missing_height_runs.sql",
    "head_arrival_lag": "head_vs_txn_arrival.sql",
    "feed_connection_stats": "connection_health.sql",
    "miner_block_counts": "blocks_per_miner.sql",
    "childless_blocks": "heads_without_children.sql",
    "chain_segments": "chain_roots.sql",
    "address_value_totals": "address_flows.sql",
    "top_receivers": "top_100_receivers.sql",
    "address_first_seen": "address_first_sighting.sql",
    "value_histogram": "value_digit_buckets.sql",
    "hourly_value_volume": "value_per_arrival_hour.sql",
    "txn_table_upsert": "txn_table_rows.sql",
    "block_head_upsert": "head_table_rows.sql",
}

# Query name -> file continuing from the fraud rule's alerts.
ALERTS = {
    "alerts_by_hour": "alert_volume_per_hour.sql",
    "account_activity_summary": "account_profiles.sql",
    "rule_alert_precision": "policy_precision.sql",
}

# Streaming and incremental forms whose final result equals a batch query.
SAME_AS = {
    "sse_payloads_stream": "sse_payloads",
    "decode_transactions_stream": "decode_transactions",
    "txn_block_join_stream": "txn_block_join",
    "txn_count_stream": "txn_count",
    "tumbling_count_stream": "tumbling_count",
    "block_value_total_stream": "block_value_total",
    "block_value_changelog_stream": "block_value_total",
    "ledger_analytics_stream": "block_value_total",
    "block_totals_merge": "block_value_total",
    "block_value_total_sql": "block_value_total",
    "fraud_detection_stream": "fraud_detection",
    "alert_table_idempotent": "fraud_detection",
}

REFERENCE_SQL = sorted({*STANDALONE, *LEDGER, *ALERTS, *SAME_AS})


def _read(name: str) -> str:
    return (HERE / name).read_text()


def _strip_final(sql: str) -> str:
    return sql.strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The SQL text stating the result of query ``name``."""
    name = SAME_AS.get(name, name)
    if name in STANDALONE:
        return _read(STANDALONE[name])
    if name in LEDGER:
        return _read("ledger_events.sql").rstrip() + "\n" + _read(LEDGER[name]).strip()
    if name in ALERTS:
        alerts = _strip_final(_read(STANDALONE["fraud_detection"]))
        head = f"WITH alerts AS (\n{alerts}\n)"
        if name == "rule_alert_precision":
            own = _strip_final(_read(STANDALONE["fraud_alerts_own_timer"]))
            labels = _strip_final(_read(STANDALONE["chargeback_labels"]))
            head += f", own_alerts AS (\n{own}\n), labels AS (\n{labels}\n)"
        return head + "\n" + _read(ALERTS[name]).strip()
    raise KeyError(name)

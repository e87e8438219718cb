"""Approximate queries against exact brute-force answers and their error bounds."""

import math
from collections import Counter, defaultdict

from blockpulse.operators import ledger
from blockpulse.plans import fraud as fraud_plans
from blockpulse.plans import ledger as ledger_plans


def hour_of(ts):
    return math.floor(ts.timestamp() / 3600)


def within_bounds(estimates, exact):
    """Every estimate within 10%, and at least 95% of them within 5%."""
    assert set(estimates) == set(exact)
    errors = [abs(estimates[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_senders_per_hour(spark, data_root):
    tables = f"{data_root}/sf0.1"
    exact = defaultdict(set)
    for r in ledger_plans.txns(spark, tables).collect():
        exact[hour_of(r.received_at)].add(r.from_address.lower())
    got = {hour_of(r.hour_start): r.est_senders for r in ledger_plans.approx_distinct_senders(spark, tables).collect()}
    within_bounds(got, {h: len(s) for h, s in exact.items()})


def test_distinct_accounts_per_hour(spark, data_root):
    tables = f"{data_root}/sf0.1"
    exact = defaultdict(set)
    for r in fraud_plans.account_rows(spark, tables).collect():
        exact[hour_of(r.ts)].add(r.account_id)
    got = {hour_of(r.hour_start): r.est_accounts for r in fraud_plans.approx_distinct_accounts(spark, tables).collect()}
    within_bounds(got, {h: len(s) for h, s in exact.items()})


def test_value_quantiles_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.1"
    joined = ledger.txn_block_join(ledger_plans.txns(spark, tables), ledger_plans.heads(spark, tables)).collect()
    groups = defaultdict(list)
    for r in joined:
        if r.value.isascii() and r.value.isdigit() and len(r.value) <= 38:
            groups[r.number].append(int(r.value))
    got = {r.number: r for r in ledger_plans.approx_value_quantiles(spark, tables).collect()}
    assert set(got) == set(groups)
    for number, values in groups.items():
        values.sort()
        n = len(values)
        row = got[number]
        assert row.n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = int(row[col])
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (number, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = ledger_plans.txns(spark, tables).collect()
    per_hash = {}
    for r in rows:
        per_hash.setdefault(r.hash, set()).add(r.to_address.lower())
    n = len(per_hash)
    exact = Counter()
    for receivers in per_hash.values():
        for address in receivers:
            exact[address] += 1
    got = {r.address: r.est_count for r in ledger_plans.heavy_hitter_receivers(spark, tables).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.005 * n for a in got)
    assert all(abs(got[a] - exact[a]) <= 0.001 * n for a in got)

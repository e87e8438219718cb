"""Gas prices, token flows, lags and squares against plain Python over the same payloads."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from blockpulse.functions.values import hex_to_decimal
from blockpulse.operators import market
from blockpulse.plans import jobs
from blockpulse.plans import ledger as ledger_plans

ORDER = ("received_at", "chunk_id", "event_no")


def first_payloads(accepted, payloads):
    """The parsed payload of each hash's earliest accepted delivery."""
    raw = {(r.chunk_id, r.event_no): r.payload for r in payloads}
    out = {}
    for r in sorted(accepted, key=lambda r: tuple(r[c] for c in ORDER)):
        out.setdefault(r.hash, json.loads(raw[r.chunk_id, r.event_no]))
    return out


def whole(value):
    if isinstance(value, str) and re.fullmatch("-?[0-9]+", value):
        return int(value)
    return int(value) if isinstance(value, (int, float)) and not isinstance(value, bool) and value == int(value) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gas_market(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    payloads = ledger_plans.sse_payloads(spark, tables).where("feed = 'head'").collect()
    expected = defaultdict(list)
    for p in first_payloads(ledger_plans.heads(spark, tables).collect(), payloads).values():
        fee, (used, limit, at) = p.get("baseFeePerGas"), (whole(p.get(k)) for k in ("gasUsed", "gasLimit", "timestamp"))
        if isinstance(fee, str) and re.fullmatch("0x[0-9a-fA-F]{1,15}", fee) and None not in (used, limit, at) and min(used, at) >= 0 and limit > 0:
            expected[at // 3600].append((int(fee, 16), used, limit))
    got = {int(r.hour_start.timestamp()) // 3600: r for r in ledger_plans.hourly_gas_market(spark, tables).collect()}
    assert set(got) == set(expected)
    for hour, rows in expected.items():
        fees, used, limit = zip(*rows)
        r = got[hour]
        assert (r.blocks, r.min_base_fee, r.max_base_fee, int(r.burned)) == (len(rows), min(fees), max(fees), sum(f * u for f, u in zip(fees, used)))
        assert r.fullness == pytest.approx(sum(used) / sum(limit), rel=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_token_flows(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    payloads = ledger_plans.sse_payloads(spark, tables).where("feed = 'txn'").collect()
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for p in first_payloads(ledger_plans.txns(spark, tables).collect(), payloads).values():
        call = p.get("input")
        if isinstance(call, str) and re.fullmatch("0x(?i:a9059cbb[0-9a-f]{128})", call) and int(call[-64:], 16) < 10**38:
            amount, token = int(call[-64:], 16), p["to"].lower()
            for holder, at in ((f"0x{call[34:74]}".lower(), 0), (p["from"].lower(), 2)):
                expected[token, holder][at] += 1
                expected[token, holder][at + 1] += amount
    rows = ledger_plans.token_holder_flows(spark, tables).collect()
    assert {(r.token, r.holder): [r.received_count, int(r.received_amount), r.sent_count, int(r.sent_amount)] for r in rows} == expected
    assert len(rows) == len(expected) and all(r.net_amount == r.received_amount - r.sent_amount for r in rows)
    assert sum(r.net_amount for r in rows) == 0


def frame(spark, *payloads):
    body = "".join(f"data: {json.dumps(p)}\n\n" for p in payloads)
    return spark.createDataFrame([(1, 1, datetime(2026, 5, 4), body)], "chunk_id long, conn_id long, received_at timestamp, body string")


def test_edges_of_amounts_and_fees(spark):
    most = 10**38 - 1
    values = {f"{most:064x}": most, f"{most + 1:x}": None, f"{1 << 64:X}": 1 << 64, "f" * 32: None, "1" + "0" * 63: None, "0": 0, "Ff": 255}
    rows = spark.createDataFrame([(v,) for v in values], "h string").select("h", hex_to_decimal(F.col("h")).alias("d")).collect()
    assert {r.h: None if r.d is None else int(r.d) for r in rows} == values
    # Made-up blocks: base fees of 15 and 16 hex digits, and gas that is no number.
    block = {"miner": "0xa", "number": 1, "parentHash": "p", "gasUsed": 9_000_000_000, "gasLimit": "30000000000", "timestamp": 7200}
    fees = {"a": "0x" + "f" * 15, "b": "0x" + "f" * 16, "c": "0x", "d": 12, "e": "0x0"}
    blocks = [block | {"hash": h, "baseFeePerGas": fee} for h, fee in fees.items()] + [block | {"hash": "g", "baseFeePerGas": "0x1", "gasUsed": [1]}]
    (row,) = market.hourly_gas_market(frame(spark, *blocks)).collect()
    assert (row.blocks, row.min_base_fee, row.max_base_fee, int(row.burned)) == (2, 0, 16**15 - 1, (16**15 - 1) * 9_000_000_000)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lag_quantiles(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    heads, txns = {}, {}
    for r in ledger_plans.heads(spark, tables).collect():
        heads[r.hash] = min(heads.get(r.hash, r.received_at), r.received_at)
    for r in ledger_plans.txns(spark, tables).collect():
        txns[r.hash, r.block_hash] = min(txns.get((r.hash, r.block_hash), r.received_at), r.received_at)
    hours = defaultdict(list)
    for (_, block), at in txns.items():
        if block in heads:
            hours[at.replace(minute=0, second=0, microsecond=0)].append((at - heads[block]) / timedelta(microseconds=1) / 1e6)
    rows = ledger_plans.head_txn_lag_quantiles(spark, tables).collect()
    assert {r.hour_start: r.n for r in rows} == {h: len(lags) for h, lags in hours.items()}
    for r in rows:
        lags = sorted(hours[r.hour_start])
        for q, found in ((0.5, r.p50_seconds), (0.99, r.p99_seconds)):
            ranks = [i for i, lag in enumerate(lags, 1) if lag == found]
            wanted = -(-int(q * 100) * r.n // 100)
            assert ranks and min(abs(rank - wanted) for rank in ranks) <= 0.001 * r.n + 1


def test_squares(spark, sf0001, scratch):
    rows = jobs.count_squares(spark, sf0001, f"{scratch}/out").collect()
    assert sum(r.square for r in rows) == 332833500
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out/lines").collect()) == sorted(f"Count: {r.value ** 2}" for r in rows)
    # Made-up values at the edges of 64 bits, and a repeated one.
    edges = [(1, -(2**63)), (2, 2**63 - 1), (3, -9), (4, 9), (5, 9)]
    spark.createDataFrame(edges, "item_id long, value long").write.parquet(f"{scratch}/sequence_values.parquet")
    assert {r.item_id: (int(r.square), r.line) for r in jobs.count_squares(spark, scratch).collect()} == {i: (v * v, f"Count: {v * v}") for i, v in edges}

"""Corrected totals, followed money and field profiles against sequential models."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blockpulse.operators import settlement
from blockpulse.operators.profile import payload_schema_profile
from blockpulse.plans import ledger as ledger_plans

TRANSFERS = "sender string, receiver string, value decimal(38,0), at struct<block_number: bigint, position: bigint, hash: string>"


def follow(transfers, source):
    """Reached addresses, by going through the transfers in order."""
    first, total, hops = {}, Counter(), {source: 0}
    for sender, receiver, value, at in sorted(transfers, key=lambda t: t[3]):
        if sender in hops and receiver != source:
            if receiver not in hops:
                first[receiver], hops[receiver] = at, hops[sender] + 1
            total[receiver] += value
    return {a: (at[2], at[0], hops[a], total[a]) for a, at in first.items()}


@pytest.mark.parametrize("seed,addresses", [(1, 12), (2, 60), (3, 200)])
def test_money_is_followed_as_in_a_walk_through_all_transfers(spark, seed, addresses):
    rng = random.Random(seed)
    names = [f"a{i}" for i in range(addresses)]
    rows = [(rng.choice(names), rng.choice(names), Decimal(rng.randint(1, 9)), (rng.randint(0, 20), rng.randint(0, 3), f"h{i}")) for i in range(300)]
    rows += [("far", "away", Decimal(1), (5, 5, "x"))]
    transfers = spark.createDataFrame(rows, TRANSFERS)
    got = {r.address: tuple(r)[1:] for r in settlement.funds_trace(transfers, "a3").collect()}
    assert got == follow(rows, "a3")
    sent = Counter(r[0] for r in rows)
    busiest = min(sent, key=lambda a: (-sent[a], a))
    assert {r.address for r in settlement.funds_trace(transfers).collect()} == set(follow(rows, busiest))


def test_no_transfers_reach_nobody(spark):
    assert settlement.funds_trace(spark.createDataFrame([], TRANSFERS)).count() == 0


def test_restatement_counts_settled_transactions_once(spark, sf001):
    txns = ledger_plans.txns(spark, sf001)
    finality = ledger_plans.transaction_finality(spark, sf001)
    fate = {r.hash: r for r in finality.collect() if r.status == "settled"}
    first = {}
    for r in sorted(txns.collect(), key=lambda r: (r.received_at, r.chunk_id, r.event_no)):
        if r.hash in fate and fate[r.hash].block_hash == r.block_hash:
            first.setdefault(r.hash, r.value)
    totals = defaultdict(lambda: [0, 0])
    for h, value in first.items():
        if value.isascii() and value.isdigit() and len(value) <= 38:
            totals[fate[h].number][0] += 1
            totals[fate[h].number][1] += int(value)
    published = {r.number: int(r.total_value) for r in ledger_plans.block_value_total(spark, sf001).collect()}
    expected = {n: (totals[n][0], published.get(n, 0), totals[n][1], totals[n][1] - published.get(n, 0)) for n in {*published, *totals}}
    rows = ledger_plans.ledger_restatement(spark, sf001)
    assert {r.number: (r.txns, *map(int, r[2:])) for r in rows.collect()} == expected
    # A read that arrives once more changes nothing that was settled.
    again = settlement.ledger_restatement(txns.union(txns.withColumn("received_at", F.lit(datetime(2100, 1, 1)))), finality, ledger_plans.block_value_total(spark, sf001))
    assert {r.number: (r.txns, int(r.corrected_value)) for r in again.collect()} == {n: (e[0], e[2]) for n, e in expected.items()}


def kinds(value, path="$"):
    """Path and JSON type of everything inside ``value``."""
    inner = [(f"{path}.{k}", v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
    for at, v in inner:
        name = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(v), "number")
        yield at, name
        yield from kinds(v, at)


def test_profile_lists_every_field_at_any_depth(spark, sf001):
    # Made up for the test: clashing paths, escapes, repeated keys, numbers of all kinds.
    odd = ['{"a.b": 1, "a": {"b": 2, "c": [[], [1, null, {"d": true}]]}}', '{"\\u0061": "x", "n": 1e400, "m": 12345678901234567890123, "a": 1.5}', "{}", "[1]", '{"a": 1} x', '{"deep": ' + "[" * 12 + "{}" + "]" * 12 + "}"]
    made = spark.createDataFrame([("txn", -1, i, None, datetime(2030, 1, i + 1), t) for i, t in enumerate(odd)], "feed string, chunk_id bigint, event_no int, conn_id bigint, received_at timestamp, payload string")
    payloads = ledger_plans.sse_payloads(spark, sf001).union(made)
    bad = {(r.feed, r.chunk_id, r.event_no) for r in ledger_plans.decode_rejects(spark, sf001).collect() if r.error == "not_json"} | {("txn", -1, 3), ("txn", -1, 4)}
    seen = defaultdict(list)
    for r in payloads.collect():
        if (r.feed, r.chunk_id, r.event_no) not in bad:
            for (path, kind), n in Counter(kinds(json.loads(r.payload))).items():
                seen[r.feed, path, kind].append((n, r.received_at))
    expected = {k: (len(v), sum(n for n, _ in v), min(t for _, t in v), max(t for _, t in v)) for k, v in seen.items()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in payload_schema_profile(payloads).collect()}
    assert {k: (got.get(k), expected.get(k)) for k in {*got, *expected} if got.get(k) != expected.get(k)} == {}

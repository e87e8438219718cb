"""Forks, finality and account velocity against sequential models."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from blockpulse.operators import forks, ordered
from blockpulse.operators.velocity import account_velocity
from blockpulse.plans import fraud as fraud_plans
from blockpulse.plans import ledger as ledger_plans


def fates(nodes):
    """Reach, forks and lost heads of ``{hash: (number, parent)}``, by walking every head upwards."""
    own_ancestor = set()
    for h in nodes:
        seen, at = set(), nodes[h][1]
        while at in nodes and at not in seen and at != h:
            seen.add(at)
            at = nodes[at][1]
        if at == h:
            own_ancestor.add(h)
    nodes = {h: v for h, v in nodes.items() if h not in own_ancestor}
    reach = dict.fromkeys(nodes, 1)
    for h in nodes:
        at, length = h, 1
        while at in nodes:
            reach[at] = max(reach[at], length)
            at, length = nodes[at][1], length + 1
    rivals = defaultdict(list)
    for h, (_, parent) in nodes.items():
        rivals[parent].append(h)
    found, losers = {}, set()
    for parent, held in rivals.items():
        if len(held) > 1:
            held.sort(key=lambda h: (-reach[h], h))
            losers.update(held[1:])
            settled = reach[held[0]] > reach[held[1]]
            found[parent] = (min(nodes[h][0] for h in held), len(held), reach[held[1]], settled, held[0] if settled else None)

    def lost(h):
        while h in nodes:
            if h in losers:
                return True
            h = nodes[h][1]
        return False

    return reach, found, {h: lost(h) for h in nodes}, nodes


def finality(pairs, reach, lost, nodes):
    out = {}
    for txn, held in pairs.items():
        stays = sorted((b for b in held if b in nodes and not lost[b]), key=lambda b: (-reach[b], b))
        if stays:
            out[txn] = ("settled", stays[0], nodes[stays[0]][0], reach[stays[0]])
        else:
            out[txn] = ("lost" if any(b in nodes for b in held) else "unknown", None, None, None)
    return out


def made_up_tree(seed):
    """A made-up tree with long branches, ties, a shared unknown parent, a loop and a branch behind it."""
    draw = random.Random(seed)
    nodes = {"h000": (1, "gone"), "h001": (1, "gone")}
    for i in range(2, 70):
        parent = f"h{i - 1 if draw.random() < 0.7 else draw.randrange(i):03d}"
        nodes[f"h{i:03d}"] = (nodes[parent][0] + 1, parent)
    nodes |= {"x1": (5, "x3"), "x2": (6, "x1"), "x3": (7, "x2"), "y1": (8, "x3"), "y2": (9, "y1"), "y3": (9, "y1"), "z": (1, "z")}
    return nodes


def test_made_up_trees(spark):
    for seed in (1, 2):
        nodes = made_up_tree(seed)
        reach, found, lost, left = fates(nodes)
        fed = [(h, *v) for i, (h, v) in enumerate(nodes.items()) if i % 3]
        logged = [(h, *v) for i, (h, v) in enumerate(nodes.items()) if i % 2 or not i % 3]
        heads = spark.createDataFrame(fed, "hash string, number long, parent_hash string").selectExpr("*", "timestamp'2026-05-04' received_at", "1L chunk_id", "1 event_no")
        # Made-up later deliveries that contradict the first one, and a repeated log entry.
        heads = heads.union(heads.limit(5).selectExpr("hash", "number + 100", "'other'", "received_at", "2L", "1"))
        peers = spark.createDataFrame([*logged, logged[0]], "hash string, number long, parent_hash string").withColumn("peer_head_id", F.monotonically_increasing_id())
        rows = forks.reorg_depth(heads, peers).collect()
        assert {r.parent_hash: tuple(r)[1:] for r in rows} == found and len(rows) == len(found)
        state = forks.head_fates(heads, peers)
        assert {r.hash: (r.number, r.reach, r.lost) for r in state.collect()} == {h: (left[h][0], reach[h], lost[h]) for h in left}
        blocks = [*nodes, "never seen"]
        pairs = {f"t{i}": set(random.Random(i).choices(blocks, k=1 + i % 4)) for i in range(80)}
        txns = spark.createDataFrame([(t, b) for t, held in pairs.items() for b in held for _ in range(2)], "hash string, block_hash string")
        rows = forks.transaction_finality(txns, state).collect()
        assert {r.hash: tuple(r)[1:] for r in rows} == finality(pairs, reach, lost, left) and len(rows) == len(pairs)
    assert forks.reorg_depth(heads.limit(0), peers.limit(0)).count() == 0


def test_forks_of_the_tables(spark, sf001):
    nodes = {}
    for r in sorted(ledger_plans.peer_heads(spark, sf001).collect(), key=lambda r: r.peer_head_id):
        nodes.setdefault(r.hash, (r.number, r.parent_hash))
    fed = {}
    for r in sorted(ledger_plans.heads(spark, sf001).collect(), key=lambda r: (r.received_at, r.chunk_id, r.event_no)):
        fed.setdefault(r.hash, (r.number, r.parent_hash))
    reach, found, lost, left = fates(nodes | fed)
    assert {r.parent_hash: tuple(r)[1:] for r in ledger_plans.reorg_depth(spark, sf001).collect()} == found
    pairs = defaultdict(set)
    for r in ledger_plans.txns(spark, sf001).collect():
        pairs[r.hash].add(r.block_hash)
    got = {r.hash: tuple(r)[1:] for r in ledger_plans.transaction_finality(spark, sf001).collect()}
    assert got == finality(pairs, reach, lost, left)
    assert {status for status, *_ in got.values()} == {"settled", "lost", "unknown"}


def velocity_model(rows):
    """Velocity by looking at all earlier rows of an account; ``rows`` are (account, micros, seq, amount)."""
    by_account, out = defaultdict(list), {}
    for account, at, seq, amount in {r[2]: r for r in rows}.values():
        cents = Decimal(0) if amount is None or amount != amount else Decimal(str(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        by_account[account].append((at, seq, cents))
    for account, held in by_account.items():
        held.sort()
        for i, (at, seq, _) in enumerate(held):
            out[seq] = [account]
            for length in (3600, 86_400):
                past = [c for t, _, c in held[:i] if t > at - length * 1_000_000]
                out[seq] += [len(past), sum(past, Decimal(0))]
            out[seq].append((at - held[i - 1][0]) / 1e6 if i else None)
    return out


def velocity_rows(result):
    cols = ("account_id", "txns_1h", "amount_1h", "txns_24h", "amount_24h", "seconds_since_prev")
    return {r.seq: [r[c] for c in cols] for r in result.collect()}


def test_velocity_equals_model(spark, sf0001, monkeypatch):
    draw, start = random.Random(4), 1_777_852_800_000_000
    # Made-up rows: ties in time, gaps of exactly an hour and a day, refunds, unreadable amounts, a silent week.
    steps = [0, 1, 1_800_000_000, 3_600_000_000, 3_600_000_001, 86_400_000_000, 86_400_000_000 - 3_600_000_000, 604_800_000_000]
    at, rows = start, []
    for seq in range(300):
        at += draw.choice(steps[:5] if seq % 9 else steps)
        rows.append((draw.choice([1, 1, 2]), at, seq * 7 % 300, draw.choice([0.1, 0.2, -5.25, 1234567.89, None, float("nan"), 0.0])))
    table = spark.createDataFrame(rows + rows[:40], "account_id long, at long, seq long, amount double").select("account_id", F.timestamp_micros("at").alias("ts"), "seq", "amount")
    assert velocity_rows(account_velocity(table)) == velocity_model(rows)
    assert account_velocity(table.limit(0)).count() == 0
    held = fraud_plans.account_rows(spark, sf0001).select("account_id", F.unix_micros("ts"), "seq", "amount").collect()
    assert velocity_rows(fraud_plans.account_velocity(spark, sf0001)) == velocity_model([tuple(r) for r in held])
    # With busy accounts, whose time is cut into buckets, next to others.
    monkeypatch.setattr(ordered, "KEY_ROWS", 120)
    assert velocity_rows(account_velocity(table)) == velocity_model(rows)
    # Rows without account or time are left out, and change nothing for the others.
    odd = spark.createDataFrame([(None, start, 900, 1.0), (1, None, 901, 1.0), (3, start, None, 1.0)], "account_id long, at long, seq long, amount double")
    odd = odd.select("account_id", F.timestamp_micros("at").alias("ts"), "seq", "amount")
    assert velocity_rows(account_velocity(table.union(odd))) == velocity_model(rows) | {None: [3, 0, 0, 0, 0, None]}


def test_velocity_sends_a_row_once_to_its_account(spark, sf0001):
    plan = fraud_plans.account_velocity(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    rows_side = plan[: plan.index("Exchange hashpartitioning(seq")]
    assert rows_side.count("Exchange hashpartitioning") == 1 and rows_side.index("Generate inline") < rows_side.index("Exchange hashpartitioning(account_id")


def test_no_join_sends_a_growing_table_through_the_driver(spark, sf0001):
    plan = ledger_plans.transaction_finality(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

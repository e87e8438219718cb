"""Join, exact totals, changelogs and block reports against hand cases and brute force."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from blockpulse.operators import blocks, chain, ledger
from blockpulse.plans import jobs
from blockpulse.plans import ledger as ledger_plans

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def heads_df(spark, rows):
    """rows: (chunk_id, seconds, hash, number, parent_hash)."""
    data = [(c, 1, T0 + dt.timedelta(seconds=s), h, "0xminer", n, p) for c, s, h, n, p in rows]
    return spark.createDataFrame(
        data,
        "chunk_id bigint, event_no int, received_at timestamp, hash string, miner string, number bigint, parent_hash string",
    )


def txns_df(spark, rows):
    """rows: (chunk_id, seconds, hash, block_hash, value)."""
    data = [(c, 1, T0 + dt.timedelta(seconds=s), h, b, "0xf", "0xt", v) for c, s, h, b, v in rows]
    return spark.createDataFrame(
        data,
        "chunk_id bigint, event_no int, received_at timestamp, hash string, block_hash string, "
        "from_address string, to_address string, value string",
    )


def example(spark):
    heads = heads_df(spark, [(1, 0, "a", 1, "p"), (2, 10, "b", 2, "a"), (3, 20, "a", 1, "p")])
    txns = txns_df(
        spark,
        [
            (11, 0, "t1", "a", "5"),
            (12, 0, "t2", "b", "7"),
            (13, 10, "t3", "a", "1"),
            (14, 20, "t4", "z", "9"),
            (15, 25, "t5", "b", "0"),
            (16, 26, "t6", "b", "0x10"),
            (17, 27, "t7", "a", "123456789012345678901234567890"),
        ],
    )
    return txns, heads


def test_totals_and_join_on_hand_example(spark):
    txns, heads = example(spark)
    big = 123456789012345678901234567890
    totals = {r.number: r.total_value for r in ledger.block_value_total(txns, heads).collect()}
    assert totals == {1: Decimal(2 * (5 + 1 + big)), 2: Decimal(7)}
    assert ledger.txn_block_join(txns, heads).count() == 2 * 3 + 3


def test_changelog_folds_to_totals_and_has_expected_rows(spark):
    txns, heads = example(spark)
    log = ledger.block_value_changelog(txns, heads)
    rows = log.collect()
    folded = {r.number: r.total_value for r in ledger.fold_changelog(log).collect()}
    totals = {r.number: r.total_value for r in ledger.block_value_total(txns, heads).collect()}
    assert folded == totals
    per_number = defaultdict(list)
    for r in rows:
        per_number[r.number].append((r.version, r.op, r.total_value))
    # number 2: t2 (7) inserts, t5 (0) changes nothing; t6 is not a valid value.
    assert sorted(per_number[2]) == [(1, "+I", Decimal(7))]
    ops = Counter(op for _, op, _ in per_number[1])
    assert ops["+I"] == 1 and ops["-U"] == ops["+U"] == 5
    for r in rows:
        assert r.line == f"SUM Txn Value> {r.op}[{r.number}, {r.total_value}]"


def test_join_changelog_lines(spark):
    txns, heads = example(spark)
    rows = ledger.join_changelog(txns, heads).collect()
    assert {r.op for r in rows} == {"+I"}
    assert all(r.line == f"Transactions> +I[{r.hash}, {r.value}, {r.number}]" for r in rows)


def test_block_value_total_matches_brute_force(spark, sf001):
    txns = ledger_plans.txns(spark, sf001).collect()
    heads = ledger_plans.heads(spark, sf001).collect()
    by_hash = defaultdict(list)
    for h in heads:
        by_hash[h.hash].append(h.number)
    expected = defaultdict(int)
    pairs = 0
    for t in txns:
        for number in by_hash.get(t.block_hash, []):
            pairs += 1
            if t.value.isdigit() and t.value.isascii() and 1 <= len(t.value) <= 38:
                expected[number] += int(t.value)
    got = {r.number: int(r.total_value) for r in ledger_plans.block_value_total(spark, sf001).collect()}
    assert got == dict(expected)
    assert ledger_plans.txn_block_join(spark, sf001).count() == pairs
    assert {r.number: int(r.total_value) for r in jobs.ledger_analytics(spark, sf001).collect()} == got


def test_changelog_row_count_law(spark, sf001):
    txns, heads = ledger_plans.txns(spark, sf001), ledger_plans.heads(spark, sf001)
    joined = ledger.join_with_arrival(txns, heads).where("value rlike '^[0-9]{1,38}$'")
    log = ledger.block_value_changelog(txns, heads)
    numbers = joined.select("number").distinct().count()
    zero_later = (
        joined.selectExpr("number", "cast(value as decimal(38,0)) = 0 as z", "greatest(txn_received_at, head_received_at) as a",
                          "txn_chunk_id", "txn_event_no", "head_chunk_id", "head_event_no")
        .createOrReplaceTempView("jr")
    )
    assert zero_later is None
    unchanged = spark.sql(
        "select count(*) from (select z, row_number() over (partition by number order by a, txn_chunk_id, txn_event_no, "
        "head_chunk_id, head_event_no) rn from jr) where z and rn > 1"
    ).first()[0]
    assert log.count() == 2 * joined.count() - numbers - 2 * unchanged


def test_block_reports_match_brute_force(spark, sf001):
    txns = ledger_plans.txns(spark, sf001).collect()
    heads = ledger_plans.heads(spark, sf001).collect()
    head_hashes = {h.hash for h in heads}
    named = {t.block_hash for t in txns}
    orphans = {(t.hash, t.block_hash) for t in txns if t.block_hash not in head_hashes}
    assert {(r.hash, r.block_hash) for r in ledger_plans.orphan_transactions(spark, sf001).collect()} == orphans
    assert {r.hash for r in ledger_plans.empty_blocks(spark, sf001).collect()} == head_hashes - named
    numbers = sorted({h.number for h in heads})
    missing = sorted(set(range(numbers[0], numbers[-1] + 1)) - set(numbers))
    gaps = [(r.gap_start, r.gap_end) for r in ledger_plans.block_height_gaps(spark, sf001).orderBy("gap_start").collect()]
    assert sum(e - s + 1 for s, e in gaps) == len(missing)
    assert all(n in missing for s, e in gaps for n in range(s, e + 1))


def test_chain_segments_walk_parents_and_detect_loops(spark):
    heads = heads_df(
        spark,
        [
            (1, 0, "a", 1, "x"),
            (2, 1, "b", 2, "a"),
            (3, 2, "c", 3, "b"),
            (4, 3, "d", 3, "b"),
            (5, 4, "e", 4, "c"),
            (6, 5, "l1", 9, "l2"),
            (7, 6, "l2", 9, "l1"),
            (8, 7, "m", 10, "l1"),
        ],
    )
    got = {r.hash: (r.root_hash, r.root_number, r.hops) for r in chain.chain_segments(heads).collect()}
    assert got["a"] == ("a", 1, 0)
    assert got["e"] == ("a", 1, 3)
    assert got["d"] == ("a", 1, 2)
    assert got["l1"] == got["l2"] == got["m"] == (None, None, None)
    childless = {r.hash: r.has_competitor for r in chain.childless_blocks(heads).collect()}
    assert childless == {"d": True, "e": False}


def test_height_gaps_across_buckets(spark):
    heads = heads_df(spark, [(i, 0, f"h{n}", n, "p") for i, n in enumerate([1, 2, 5, 9, 10, 40])])
    got = [(r.gap_start, r.gap_end, r.gap_size) for r in blocks.block_height_gaps(heads, bucket_width=4).orderBy("gap_start").collect()]
    assert got == [(3, 4, 2), (6, 8, 3), (11, 39, 29)]


def sequential_changelog(joined_rows):
    """Changelog rows by replaying each number's join rows in arrival order."""
    out = []
    per_number = defaultdict(list)
    for r in joined_rows:
        per_number[r["number"]].append(r)
    for number, rows in per_number.items():
        rows.sort(key=lambda r: (r["arrival"], r["txn_chunk_id"], r["txn_event_no"], r["head_chunk_id"], r["head_event_no"]))
        total, version = None, 0
        for r in rows:
            v = int(r["value"])
            if total is None:
                total, version = v, 1
                out.append((number, 1, "+I", total))
            elif v != 0:
                version += 1
                out.append((number, version, "-U", total))
                total += v
                out.append((number, version, "+U", total))
    return sorted(out)


def test_changelog_matches_sequential_replay_across_buckets(spark, sf001):
    txns, heads = ledger_plans.txns(spark, sf001), ledger_plans.heads(spark, sf001)
    joined = ledger.join_with_arrival(txns, heads).where("value rlike '^[0-9]{1,38}$'").selectExpr(
        "number", "value", "greatest(txn_received_at, head_received_at) as arrival",
        "txn_chunk_id", "txn_event_no", "head_chunk_id", "head_event_no"
    )
    expected = sequential_changelog([r.asDict() for r in joined.collect()])
    for width in (1, 60, 86400):
        got = sorted(
            (r.number, r.version, r.op, int(r.total_value))
            for r in ledger.block_value_changelog(txns, heads, bucket_seconds=width).collect()
        )
        assert got == expected


def test_sql_view_form_equals_dataframe_form(spark, sf001):
    from blockpulse.plans import views

    got = sorted(map(tuple, views.block_value_total_sql(spark, sf001).collect()))
    assert got == sorted(map(tuple, ledger_plans.block_value_total(spark, sf001).collect()))


def test_chain_segments_on_long_chain(spark):
    n = 300
    rows = [(i + 1, i, f"h{i}", i, f"h{i - 1}" if i else "genesis") for i in range(n)]
    got = {r.hash: (r.root_hash, r.hops) for r in chain.chain_segments(heads_df(spark, rows)).collect()}
    assert all(got[f"h{i}"] == ("h0", i) for i in range(n))

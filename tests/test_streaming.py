"""Streaming forms equal the batch forms over several micro-batches and across a restart."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from blockpulse.operators import fraud
from blockpulse.plans import fraud as fraud_plans
from blockpulse.plans import ledger as ledger_plans
from blockpulse.streaming import fraud as fraud_stream
from blockpulse.streaming import ledger as ledger_stream


def split_table(src_dir, table, dst_dir, parts, order):
    """Write ``table`` as ``parts`` files in ``order`` so a stream sees several batches."""
    data = pq.read_table(f"{src_dir}/{table}.parquet").sort_by(order)
    size = -(-data.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{dst_dir}/{table}-{i:03d}.parquet"
        pq.write_table(data.slice(i * size, size), name)
        names.append(name)
    return names


def keyed(rows, *cols):
    return sorted(tuple(r[c] for c in cols) for r in rows)


def test_join_and_totals_stream_equal_batch(spark, sf001, scratch):
    feeds = f"{scratch}/feeds"
    os.makedirs(feeds)
    split_table(sf001, "head_frames", feeds, 3, "received_at")
    split_table(sf001, "txn_frames", feeds, 3, "received_at")
    key = ("txn_chunk_id", "txn_event_no", "head_chunk_id", "head_event_no")
    streamed = ledger_stream.txn_block_join_stream(spark, feeds, f"{scratch}/join", max_files=1).collect()
    batch = ledger_plans.txn_block_join(spark, sf001).collect()
    assert keyed(streamed, *key) == keyed(batch, *key)
    totals = ledger_stream.block_value_total_stream(spark, feeds, f"{scratch}/totals", max_files=1).collect()
    expected = ledger_plans.block_value_total(spark, sf001).collect()
    assert keyed(totals, "number", "total_value") == keyed(expected, "number", "total_value")
    _, log = ledger_stream.block_value_stream(spark, feeds, f"{scratch}/log", max_files=1)
    rows = log.collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r.number, r.version, r.op != "-U")):
        if r.op == "-U":
            assert last[r.number] == r.total_value
        else:
            last[r.number] = r.total_value
    assert sorted(last.items()) == keyed(expected, "number", "total_value")
    counts = ledger_stream.txn_count_stream(spark, feeds, f"{scratch}/count", max_files=1).first()
    assert counts.txn_count == ledger_plans.txn_count(spark, sf001).first().txn_count


def test_fraud_stream_restart_equals_batch(spark, sf001, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    files = split_table(sf001, "account_txns", src, 4, "seq")
    live = f"{scratch}/live"
    os.makedirs(live)
    out = f"{scratch}/out"
    # First run sees half of the files; the second resumes from the checkpoint.
    for name in files[:2]:
        os.link(name, f"{live}/{os.path.basename(name)}")
    fraud_stream.fraud_detection_stream(spark, live, out, max_files=1)
    for name in files[2:]:
        os.link(name, f"{live}/{os.path.basename(name)}")
    got = fraud_stream.fraud_detection_stream(spark, live, out, max_files=1).collect()
    expected = fraud.fraud_alerts(fraud_plans.account_rows(spark, sf001)).collect()
    assert keyed(got, "seq", "account_id") == keyed(expected, "seq", "account_id")
    assert len({r.seq for r in got}) == len(got)


def test_late_row_withdraws_an_alert_and_leaves_other_hours(spark, scratch):
    """Made-up account rows: a row days late comes between a small and a large amount."""
    history, alerts = f"{scratch}/history", f"{scratch}/alerts"

    def fold(*rows):
        batch = spark.createDataFrame(rows, "account_id bigint, seq bigint, at bigint, amount double")
        batch = batch.select("account_id", "seq", F.timestamp_seconds("at").alias("ts"), "amount")
        fraud_stream.process_batch(spark, batch, history, alerts)
        return sorted(r.seq for r in fraud_stream.read_alerts(spark, alerts).collect())

    day = 86_400
    assert fold((1, 1, 3590, 0.5), (1, 2, 3610, 900.0), (1, 3, 2 * day, 0.5)) == [2]
    assert fold((1, 4, 2 * day + 5, 900.0), (2, 5, 5 * day, 0.5), (2, 6, 5 * day + 1, 900.0)) == [2, 4, 6]
    assert fold((1, 7, 3600, 50.0), (2, 6, 5 * day + 1, 900.0)) == [4, 6]


def test_ledger_stream_restart_writes_every_output_once(spark, sf001, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    heads = split_table(sf001, "head_frames", src, 4, "received_at")
    txns = split_table(sf001, "txn_frames", src, 4, "received_at")
    live = f"{scratch}/live"
    os.makedirs(live)
    out = f"{scratch}/out"
    # The first run sees the first half of both feeds; the second resumes from the checkpoint.
    for name in heads[:2] + txns[:2]:
        os.link(name, f"{live}/{os.path.basename(name)}")
    ledger_stream.ledger_analytics_stream(spark, live, out, max_files=1)
    for name in heads[2:] + txns[2:]:
        os.link(name, f"{live}/{os.path.basename(name)}")
    totals = ledger_stream.ledger_analytics_stream(spark, live, out, max_files=1).collect()
    assert keyed(totals, "number", "total_value") == keyed(
        ledger_plans.block_value_total(spark, sf001).collect(), "number", "total_value"
    )
    key = ("txn_chunk_id", "txn_event_no", "head_chunk_id", "head_event_no")
    joins = spark.read.parquet(f"{out}/join_changelog").collect()
    valid_pairs = [
        r for r in ledger_plans.txn_block_join(spark, sf001).collect() if r.value.isascii() and r.value.isdigit() and len(r.value) <= 38
    ]
    assert keyed(joins, *key) == keyed(valid_pairs, *key)
    rejects = ledger_stream.ledger_rejects(spark, out).collect()
    assert len({(r.feed, r.chunk_id, r.event_no) for r in rejects}) == len(rejects)
    accepted = sum(
        spark.read.parquet(f"{out}/{sink}").where("outcome = 'accepted'").count() for sink in ("heads", "txns")
    )
    framed = ledger_plans.sse_payloads(spark, sf001).count() + ledger_plans.oversize_frames(spark, sf001).count()
    assert accepted + len(rejects) == framed
    log = spark.read.parquet(f"{out}/total_changelog").collect()
    last = {}
    for r in sorted(log, key=lambda r: (r.number, r.version, r.op != "-U")):
        if r.op == "-U":
            assert last[r.number] == r.total_value
        else:
            last[r.number] = r.total_value
    assert sorted(last.items()) == keyed(totals, "number", "total_value")


def test_payload_and_decode_streams_restart(spark, sf001, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    txns = split_table(sf001, "txn_frames", src, 3, "chunk_id")
    heads = split_table(sf001, "head_frames", src, 3, "chunk_id")
    live = f"{scratch}/live"
    os.makedirs(live)
    for name in txns[:1] + heads[:1]:
        os.link(name, f"{live}/{os.path.basename(name)}")
    ledger_stream.sse_payloads_stream(spark, live, f"{scratch}/payloads", max_files=1)
    ledger_stream.decode_transactions_stream(spark, live, f"{scratch}/decoded", max_files=1)
    for name in txns[1:] + heads[1:]:
        os.link(name, f"{live}/{os.path.basename(name)}")
    payloads = ledger_stream.sse_payloads_stream(spark, live, f"{scratch}/payloads", max_files=1).collect()
    decoded = ledger_stream.decode_transactions_stream(spark, live, f"{scratch}/decoded", max_files=1).collect()
    pkey = ("feed", "chunk_id", "event_no")
    assert keyed(payloads, *pkey) == keyed(ledger_plans.sse_payloads(spark, sf001).collect(), *pkey)
    dkey = ("chunk_id", "event_no", "hash", "value")
    assert keyed(decoded, *dkey) == keyed(ledger_plans.decode_transactions(spark, sf001).collect(), *dkey)
    rejects = ledger_stream.decoded_rejects(spark, f"{scratch}/decoded").collect()
    expected = [r for r in ledger_plans.decode_rejects(spark, sf001).collect() if r.feed == "txn"]
    assert keyed(rejects, "chunk_id", "event_no", "error") == keyed(expected, "chunk_id", "event_no", "error")


def test_totals_fold_is_idempotent_per_batch(spark, scratch):
    from decimal import Decimal

    state, log = f"{scratch}/state", f"{scratch}/log"

    def batch(rows):
        return spark.createDataFrame(rows, "number bigint, value string")

    def totals():
        return {r.number: (r.total_value, r.version) for r in ledger_stream._read_state(spark, state).collect()}

    def changes(batch_id):
        rows = spark.read.parquet(f"{log}/batch_id={batch_id}").collect()
        return sorted((r.number, r.version, r.op, r.total_value) for r in rows)

    ledger_stream.fold_batch(spark, batch([(1, "5"), (2, "7"), (1, "0x10")]), state, log, 0)
    ledger_stream.fold_batch(spark, batch([(1, "1"), (3, "0"), (9000, "4")]), state, log, 1)
    after_one = totals()
    first_log = changes(1)
    # A replay of batch 1 (as after a failure) must change nothing.
    ledger_stream.fold_batch(spark, batch([(1, "1"), (3, "0"), (9000, "4")]), state, log, 1)
    assert totals() == after_one
    assert changes(1) == first_log
    assert after_one == {
        1: (Decimal(6), 2),
        2: (Decimal(7), 1),
        3: (Decimal(0), 1),
        9000: (Decimal(4), 1),
    }
    assert first_log == [
        (1, 2, "+U", Decimal(6)),
        (1, 2, "-U", Decimal(5)),
        (3, 1, "+I", Decimal(0)),
        (9000, 1, "+I", Decimal(4)),
    ]
    ledger_stream.fold_batch(spark, batch([(1, "0"), (2, "3")]), state, log, 2)
    assert totals()[1] == (Decimal(6), 2)
    assert totals()[2] == (Decimal(10), 2)
    assert changes(2) == [(2, 2, "+U", Decimal(10)), (2, 2, "-U", Decimal(7))]


def folder_tables(spark, src, dst):
    """The feeds as Spark writes tables (folders of part files), beside a table with a similar name."""
    for table in ("head_frames", "txn_frames", "account_txns"):
        spark.read.parquet(f"{src}/{table}.parquet").repartition(3).write.parquet(f"{dst}/{table}.parquet")
    spark.read.parquet(f"{src}/txn_frames.parquet").write.parquet(f"{dst}/txn_frames_old.parquet")


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch):
    folder_tables(spark, sf0001, scratch)
    assert ledger_stream.txn_count_stream(spark, scratch).first() == ledger_plans.txn_count(spark, sf0001).first()
    key = ("txn_chunk_id", "txn_event_no", "head_chunk_id", "head_event_no")
    joined = ledger_stream.txn_block_join_stream(spark, scratch).collect()
    assert joined and keyed(joined, *key) == keyed(ledger_plans.txn_block_join(spark, sf0001).collect(), *key)
    alerts = fraud_stream.fraud_detection_stream(spark, scratch).collect()
    assert keyed(alerts, "seq") == keyed(fraud_plans.fraud_detection(spark, sf0001).collect(), "seq")


def test_streams_without_output_rows(spark, sf0001, scratch):
    for table in ("head_frames", "txn_frames"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert ledger_stream.sse_payloads_stream(spark, scratch).count() == 0
    assert ledger_stream.txn_block_join_stream(spark, scratch).count() == 0
    assert ledger_stream.txn_count_stream(spark, scratch).first().txn_count == 0
    assert ledger_stream.ledger_analytics_stream(spark, scratch).count() == 0


def test_processing_time_windows_follow_the_reads(spark, sf0001, scratch):
    live = f"{scratch}/live"
    os.makedirs(live)
    files = split_table(sf0001, "txn_frames", scratch, 2, "chunk_id")
    split_table(sf0001, "head_frames", live, 1, "chunk_id")
    for name in files:
        os.link(name, f"{live}/{os.path.basename(name)}")
        rows = ledger_stream.proctime_tumbling_count(spark, live, f"{scratch}/out", length="1 second").collect()
    assert len(rows) == 2
    assert all((r.window_end - r.window_start).total_seconds() == 1 for r in rows)
    assert sum(r.txn_count for r in rows) == ledger_plans.txn_count(spark, sf0001).first().txn_count


def test_totals_survive_a_batch_cut_off_between_its_writes(spark, scratch, monkeypatch):
    state, log = f"{scratch}/state", f"{scratch}/log"

    def batch(rows):
        return spark.createDataFrame(rows, "number bigint, value string")

    def totals():
        return {r.number: (int(r.total_value), r.version) for r in ledger_stream._read_state(spark, state).collect()}

    monkeypatch.setattr(ledger_stream, "FULL_EVERY", 2)
    write = ledger_stream.write_batch

    def write_log_only(df, out_dir, *args):
        if out_dir == state:
            raise OSError("stopped before the totals were written")
        write(df, out_dir, *args)

    for batch_id in range(5):
        rows = batch([(1, "2"), (batch_id, "1")])
        monkeypatch.setattr(ledger_stream, "write_batch", write_log_only)
        try:
            ledger_stream.fold_batch(spark, rows, state, log, batch_id)
        except OSError:
            pass
        monkeypatch.setattr(ledger_stream, "write_batch", write)
        ledger_stream.fold_batch(spark, rows, state, log, batch_id)
    assert totals() == {0: (1, 1), 1: (11, 5), 2: (1, 1), 3: (1, 1), 4: (1, 1)}


def test_ledger_streams_resume_after_a_stop(spark, sf001, scratch):
    feeds = f"{scratch}/feeds"
    os.makedirs(feeds)
    later = [name for table in ("head_frames", "txn_frames") for name in split_table(sf001, table, feeds, 4, "received_at")[2:]]
    for name in later:
        os.rename(name, f"{name}.later")
    key = ("txn_chunk_id", "txn_event_no", "head_chunk_id", "head_event_no")

    def run(**options):
        return {
            "pairs": keyed(ledger_stream.txn_block_join_stream(spark, feeds, f"{scratch}/join", **options).collect(), *key),
            "totals": keyed(ledger_stream.block_value_total_stream(spark, feeds, f"{scratch}/totals", **options).collect(), "number", "total_value"),
            "count": ledger_stream.txn_count_stream(spark, feeds, f"{scratch}/count", **options).first().txn_count,
            "changelog": keyed(ledger_stream.block_value_changelog_stream(spark, feeds, f"{scratch}/log", **options).collect(), "number", "total_value"),
        }

    half = run(max_files=1)
    for name in later:
        os.rename(f"{name}.later", name)
    totals = keyed(ledger_plans.block_value_total(spark, sf001).collect(), "number", "total_value")
    whole = {"pairs": keyed(ledger_plans.txn_block_join(spark, sf001).collect(), *key), "totals": totals, "count": ledger_plans.txn_count(spark, sf001).first().txn_count, "changelog": totals}
    assert all(half[name] != result for name, result in whole.items())
    assert run() == whole
    assert run() == whole  # nothing new: a further start repeats no output


def test_a_batch_joins_the_earlier_totals_once(spark, scratch, monkeypatch):
    plans, write = [], ledger_stream.write_batch

    def noted(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, *args)

    monkeypatch.setattr(ledger_stream, "write_batch", noted)
    pairs = spark.createDataFrame([(1, "5"), (2, "7")], "number bigint, value string")
    for batch_id in range(2):
        ledger_stream.fold_batch(spark, pairs, f"{scratch}/state", f"{scratch}/log", batch_id)
    # What stands before the kept rows runs again for each of the two outputs.
    assert len(plans) == 4 and all("Join" not in plan[: plan.index("InMemoryTableScan")] for plan in plans)
    assert sorted(map(tuple, ledger_stream.read_totals(spark, f"{scratch}/state").collect())) == [(1, 10), (2, 14)]

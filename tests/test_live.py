"""The live ledger job: results while it runs, a stop and a second start, against the batch queries."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from blockpulse.plans import ledger as ledger_plans
from blockpulse.streaming import live


def expected(spark, folder):
    totals = ledger_plans.block_value_total(spark, folder).agg(F.coalesce(F.sum("total_value"), F.lit(0))).first()[0]
    return ledger_plans.txn_count(spark, folder).first()[0], ledger_plans.txn_block_join(spark, folder).count(), totals


def test_live_job_publishes_and_resumes(spark, sf001, scratch):
    landing, so_far, out = f"{scratch}/landing", f"{scratch}/so-far", f"{scratch}/out"
    os.makedirs(landing)
    os.makedirs(so_far)
    tables = {t: pq.read_table(f"{sf001}/{t}.parquet").sort_by("received_at") for t in ("head_frames", "txn_frames")}
    job = live.LiveLedger(spark, landing, out)
    try:
        # Transactions of the second third land before any head of it.
        for part, names in enumerate((["head_frames", "txn_frames"], ["txn_frames"], ["head_frames"], [], ["head_frames", "txn_frames"])):
            for name in names:
                table, third = tables[name], -(-tables[name].num_rows // 3)
                done = len([f for f in os.listdir(landing) if f.startswith(name)])
                pq.write_table(table.slice(done * third, third), f"{landing}/{name}-{done}.parquet")
            for name, table in tables.items():
                done = len([f for f in os.listdir(landing) if f.startswith(name)])
                pq.write_table(table.slice(0, done * -(-table.num_rows // 3)), f"{so_far}/{name}.parquet")
            if part == 3:  # nothing new has landed: stop, and start again on the same folders
                job.stop()
                assert not any(q.isActive for q in job.queries)
                job = live.LiveLedger(spark, landing, out)
            job.catch_up()
            assert tuple(live.published_summary(spark, out).first()) == expected(spark, so_far)
        job.stop()
    finally:
        for query in job.queries:
            query.stop()
    totals = {r.number: r.total_value for r in live.block_totals(spark, out).collect()}
    assert totals == {r.number: r.total_value for r in ledger_plans.block_value_total(spark, sf001).collect()}
    windows = live.window_counts(spark, out).collect()
    assert all((r.window_end - r.window_start).seconds == 16 and r.window_start.timestamp() % 16 == 0 for r in windows)

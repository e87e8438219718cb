"""Schema-checked readers and the command-line entry point."""

import datetime as dt

import pytest

from blockpulse.__main__ import main
from blockpulse.sources import read_account_txns
from blockpulse.sources.tables import SchemaMismatch

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def test_reader_rejects_missing_column(spark, scratch):
    path = f"{scratch}/no_amount.parquet"
    spark.createDataFrame([(1, T0, 1)], "account_id bigint, ts timestamp, seq bigint").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column amount"):
        read_account_txns(spark, path)


def test_reader_rejects_wrong_type(spark, scratch):
    path = f"{scratch}/text_amount.parquet"
    spark.createDataFrame([(1, T0, 1, "1.5")], "account_id bigint, ts timestamp, seq bigint, amount string").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="amount is string"):
        read_account_txns(spark, path)


def test_reader_selects_only_the_fixed_columns(spark, scratch):
    path = f"{scratch}/extra.parquet"
    spark.createDataFrame(
        [(1, T0, 1, 2.5, "x")], "account_id bigint, ts timestamp, seq bigint, amount double, note string"
    ).write.parquet(path)
    assert read_account_txns(spark, path).columns == ["account_id", "ts", "seq", "amount"]


def test_command_line_jobs(spark, sf0001, scratch, capsys):
    main(["fraud", sf0001, f"{scratch}/fraud"])
    main(["ledger", sf0001, f"{scratch}/ledger"])
    out = capsys.readouterr().out
    assert "fraud:" in out and "ledger:" in out
    assert spark.read.parquet(f"{scratch}/fraud/alerts").count() >= 0
    assert spark.read.text(f"{scratch}/ledger/total_changelog/lines").count() > 0


def test_queries_accept_empty_tables(spark, scratch):
    """Every table present with its schema but no rows: jobs return empty results, not errors."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from blockpulse.plans import jobs
    from blockpulse.plans import ledger as ledger_plans
    from blockpulse.plans import tables

    ts = pa.timestamp("us", tz="UTC")
    frame = pa.schema([("chunk_id", pa.int64()), ("conn_id", pa.int64()), ("received_at", ts), ("body", pa.string())])
    for name in ("head_frames", "txn_frames"):
        pq.write_table(frame.empty_table(), f"{scratch}/{name}.parquet")
    assert jobs.ledger_analytics(spark, scratch, f"{scratch}/out").count() == 0
    assert ledger_plans.txn_count(spark, scratch).first().txn_count == 0
    assert tables.merge_txn_round(spark, f"{scratch}/txn_table", ledger_plans.txn_frames(spark, scratch)).count() == 0

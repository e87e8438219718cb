"""The ledger job on live feed captures: ingest, decode, join, running totals, changelogs.

Both feeds are folders of captured reads that grow over time.  The
transaction-to-block join is Spark's stream-stream inner join with no
watermark, so either side may arrive first by any margin and no partner is
dropped (state is kept without a time bound, on disk).  Totals and the
retracting changelog are kept by a ``foreachBatch`` step: each batch's join
rows are reduced to one delta per block number, and the new totals of the
numbers it touches are written under the batch's own id.  Earlier batches'
files are never changed, so a batch that is cut off and replayed starts again
from the same totals.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockpulse.functions.values import VALUE_TYPE, is_valid_value
from blockpulse.operators import decode, feeds, ledger
from blockpulse.session import configure, fresh_dir, read_or_empty
from blockpulse.sources.tables import FRAME_SCHEMA
from blockpulse.streaming.common import BATCH_COLUMN, read_batches, read_stream, run_to_end, start, write_batch

HEAD_TABLE = "head_frames"
TXN_TABLE = "txn_frames"


def frame_streams(spark: SparkSession, folder: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return (
        read_stream(spark, folder, HEAD_TABLE, FRAME_SCHEMA, max_files),
        read_stream(spark, folder, TXN_TABLE, FRAME_SCHEMA, max_files),
    )


def sse_payloads_stream(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Append every non-empty, in-limit event payload of both feeds to ``out_dir/payloads``."""
    out_dir = out_dir or fresh_dir(spark, "sse_payloads_stream")
    heads, txns = frame_streams(spark, folder, max_files)
    payloads = feeds.sse_payloads(heads, txns)
    q = start(payloads, f"{out_dir}/_checkpoints/payloads", sink_dir=f"{out_dir}/payloads")
    run_to_end([q])
    return spark.read.schema(payloads.schema).parquet(f"{out_dir}/payloads")


def decode_transactions_stream(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Decode the transaction feed once per event into ``out_dir/events``, partitioned by outcome.

    The ``outcome=accepted`` partition is the typed table and
    ``outcome=rejected`` the reject table (:func:`decoded_rejects`); one
    query writes both through the exactly-once file sink.
    """
    out_dir = out_dir or fresh_dir(spark, "decode_transactions_stream")
    configure(spark)
    frames = read_stream(spark, folder, TXN_TABLE, FRAME_SCHEMA, max_files)
    classified = decode.classify_events(frames, feeds.TXN_FEED, check_value=False)
    query = (
        classified.writeStream.outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/events")
        .partitionBy("outcome")
        .trigger(availableNow=True)
        .format("parquet")
        .start(f"{out_dir}/events")
    )
    run_to_end([query])
    events = spark.read.schema(classified.schema).parquet(f"{out_dir}/events")
    return events.where(F.col("outcome") == decode.ACCEPTED).select(*decode.TXN_COLUMNS)


def decoded_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reject table written by :func:`decode_transactions_stream` under ``out_dir``."""
    return _stored_rejects(spark, f"{out_dir}/events")


def _stored_rejects(spark: SparkSession, events_dir: str) -> DataFrame:
    schema = "feed string, chunk_id bigint, event_no int, received_at timestamp, raw string, error string, outcome string"
    return read_or_empty(spark, events_dir, schema).where(F.col("outcome") == decode.REJECTED).select(*decode.REJECT_COLUMNS)


def accepted_streams(spark: SparkSession, folder: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    heads, txns = frame_streams(spark, folder, max_files)
    return decode.decode_block_heads(heads), decode.decode_transactions(txns)


def txn_block_join_stream(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Append every transaction-head pair, whichever side arrives first."""
    out_dir = out_dir or fresh_dir(spark, "txn_block_join_stream")
    heads, txns = accepted_streams(spark, folder, max_files)
    joined = ledger.txn_block_join(txns, heads)
    q = start(joined, f"{out_dir}/_checkpoints/join", sink_dir=f"{out_dir}/join")
    run_to_end([q])
    return spark.read.schema(joined.schema).parquet(f"{out_dir}/join")


def txn_count_stream(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running count of accepted deliveries, one updated row written per batch."""
    out_dir = out_dir or fresh_dir(spark, "txn_count_stream")
    _, txns = accepted_streams(spark, folder, max_files)
    counts = ledger.txn_count(txns)
    sink = f"{out_dir}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    run_to_end([start(counts, f"{out_dir}/_checkpoints/count", batch_fn=write, output_mode="complete")])
    written = read_batches(spark, sink, "txn_count bigint")
    latest = written.agg(F.max_by("txn_count", "batch_id").alias("txn_count"))
    return latest.select(F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"))


def _latest_window_counts(spark: SparkSession, counts: DataFrame, out_dir: str) -> DataFrame:
    """Write the windows each batch changes; return the latest count per window."""
    sink = f"{out_dir}/windows"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    run_to_end([start(counts, f"{out_dir}/_checkpoints/windows", batch_fn=write, output_mode="update")])
    written = read_batches(spark, sink, "window_start timestamp, window_end timestamp, txn_count bigint")
    return written.groupBy("window_start", "window_end").agg(F.max_by("txn_count", "batch_id").alias("txn_count"))


def tumbling_count_stream(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-16-second arrival window counts, updated per batch; latest count per window."""
    _, txns = accepted_streams(spark, folder, max_files)
    return _latest_window_counts(spark, ledger.tumbling_count(txns), out_dir or fresh_dir(spark, "tumbling_count_stream"))


def proctime_tumbling_count(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files: int | None = None,
    length: str = "16 seconds",
) -> DataFrame:
    """Accepted transactions per window of the time at which the stream reads them.

    Every micro-batch has one processing time, which its checkpoint keeps, so a
    replayed batch falls into the same window.
    """
    _, txns = accepted_streams(spark, folder, max_files)
    return _latest_window_counts(spark, ledger.proctime_tumbling_count(txns, length), out_dir or fresh_dir(spark, "proctime_tumbling_count"))


# Block numbers are grouped into ranges of this width; a batch reads only the
# ranges its join rows touch.
NUMBER_RANGE = 4096
# Every so many batches all totals are written, so that reads stay bounded.
FULL_EVERY = 16
STATE_SCHEMA = f"number bigint, total_value {VALUE_TYPE}, version int, number_range int"
CHANGELOG_SCHEMA = f"number bigint, version int, op string, total_value {VALUE_TYPE}, line string"


def _read_state(spark: SparkSession, state_dir: str, before_batch: int | None = None) -> DataFrame:
    """Total and version per block number, as of the latest batch or before ``before_batch``."""
    stored = read_batches(spark, state_dir, STATE_SCHEMA)
    if before_batch is None:
        newest = stored.agg(F.max(BATCH_COLUMN)).first()[0]
        before_batch = 0 if newest is None else newest + 1
    last_full = before_batch // FULL_EVERY * FULL_EVERY - 1
    latest = (
        stored.where(F.col(BATCH_COLUMN).between(last_full, before_batch - 1))
        .groupBy("number_range", "number")
        .agg(F.max_by(F.struct("total_value", "version"), BATCH_COLUMN).alias("s"))
    )
    return latest.select("number_range", "number", "s.total_value", "s.version")


def fold_batch(spark: SparkSession, joined: DataFrame, state_dir: str, changelog_dir: str, batch_id: int) -> None:
    """Add one batch of join rows to the totals and append its changelog rows.

    Reads only what earlier batches wrote and replaces only this batch's own
    output, so running it again after a failure at any point gives the same
    result.
    """
    delta = (
        joined.where(is_valid_value(F.col("value")))
        .groupBy("number")
        .agg(F.sum(F.col("value").cast(VALUE_TYPE)).alias("delta"))
        .withColumn("number_range", F.floor(F.col("number") / F.lit(NUMBER_RANGE)).cast("int"))
        .persist()
    )
    before = _read_state(spark, state_dir, batch_id)
    if (batch_id + 1) % FULL_EVERY == 0:
        merged = before.join(delta, ["number_range", "number"], "full_outer")
    else:
        ranges = [r[0] for r in delta.select("number_range").distinct().collect()]
        merged = before.where(F.col("number_range").isin(ranges)).join(delta, ["number_range", "number"], "right")
    is_new = F.col("total_value").isNull()
    moved = is_new | F.coalesce(F.col("delta") != 0, F.lit(False))
    zero = F.lit(0).cast(VALUE_TYPE)
    stepped = merged.select(
        "number_range",
        "number",
        F.col("total_value").alias("old_total"),
        (F.coalesce("total_value", zero) + F.coalesce("delta", zero)).cast(VALUE_TYPE).alias("total_value"),
        (F.coalesce("version", F.lit(0)) + moved.cast("int")).alias("version"),
        moved.alias("moved"),
    )
    # Written as changelog and as state; kept, the earlier totals are read and joined once.
    stepped = stepped.persist(StorageLevel.DISK_ONLY)
    insert = F.struct(F.lit("+I").alias("op"), F.col("total_value").alias("t"))
    retract = F.struct(F.lit("-U").alias("op"), F.col("old_total").alias("t"))
    update = F.struct(F.lit("+U").alias("op"), F.col("total_value").alias("t"))
    changes = F.when(F.col("old_total").isNull(), F.array(insert)).otherwise(F.array(retract, update))
    log = stepped.where("moved").select("number", "version", F.explode(changes).alias("c")).select(
        "number",
        "version",
        "c.op",
        F.col("c.t").alias("total_value"),
        ledger.total_line(F.col("c.op"), F.col("number"), F.col("c.t")).alias("line"),
    )
    write_batch(log, changelog_dir, batch_id)
    write_batch(stepped.select("number", "total_value", "version", "number_range"), state_dir, batch_id, ["number_range"])
    stepped.unpersist()
    delta.unpersist()


def read_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current total per block number from the streaming totals state."""
    return _read_state(spark, state_dir).select("number", "total_value")


def block_value_stream(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run the streamed join into running totals and a retracting changelog.

    Returns ``(totals, changelog)`` as written once all input is consumed.
    """
    out_dir = out_dir or fresh_dir(spark, "block_value_stream")
    heads, txns = accepted_streams(spark, folder, max_files)
    joined = ledger.txn_block_join(txns, heads)
    state_dir = f"{out_dir}/totals_state"
    changelog_dir = f"{out_dir}/total_changelog"

    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_batch(spark, batch, state_dir, changelog_dir, batch_id)

    run_to_end([start(joined, f"{out_dir}/_checkpoints/totals", batch_fn=fold)])
    totals = read_totals(spark, state_dir)
    return totals, read_batches(spark, changelog_dir, CHANGELOG_SCHEMA)


def block_value_total_stream(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Latest exact total per block number once both feeds are consumed."""
    out_dir = out_dir or fresh_dir(spark, "block_value_total_stream")
    totals, _ = block_value_stream(spark, folder, out_dir, max_files)
    return totals


def block_value_changelog_stream(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The retracting changelog, folded to the last total per number."""
    out_dir = out_dir or fresh_dir(spark, "block_value_changelog_stream")
    _, changelog = block_value_stream(spark, folder, out_dir, max_files)
    return ledger.fold_changelog(changelog)


def ledger_analytics_stream(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The whole ledger job as streams: typed tables, rejects, join changelog, totals changelog.

    Stage one decodes each feed once: one query per feed writes every event,
    with its outcome, through Spark's exactly-once file sink
    (``<out_dir>/heads`` and ``<out_dir>/txns``, partitioned by outcome; the
    rejected partitions form the reject table).  Stage two streams the
    accepted rows from those outputs (the file source follows the sink's
    commit log, so it sees each committed file once), joins them without a
    time bound and appends the join changelog.  Stage three follows that
    changelog and keeps the totals and their retracting changelog, so the join
    and its state exist once.  Returns the final per-number totals.
    """
    out_dir = out_dir or fresh_dir(spark, "ledger_analytics_stream")
    configure(spark)
    heads_raw, txns_raw = frame_streams(spark, folder, max_files)
    ck = f"{out_dir}/_checkpoints"
    stage_one = []
    schemas = {}
    for feed, frames, sink in ((feeds.HEAD_FEED, heads_raw, "heads"), (feeds.TXN_FEED, txns_raw, "txns")):
        classified = decode.classify_events(frames, feed)
        schemas[sink] = classified.schema
        writer = (
            classified.writeStream.outputMode("append")
            .option("checkpointLocation", f"{ck}/{sink}")
            .partitionBy("outcome")
            .trigger(availableNow=True)
            .format("parquet")
        )
        stage_one.append(writer.start(f"{out_dir}/{sink}"))
    run_to_end(stage_one)

    def accepted_stream(sink: str, columns: list[str]) -> DataFrame:
        reader = spark.readStream.schema(schemas[sink])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        stream = reader.parquet(f"{out_dir}/{sink}")
        return stream.where(F.col("outcome") == decode.ACCEPTED).select(*columns)

    heads = accepted_stream("heads", decode.HEAD_COLUMNS)
    txns = accepted_stream("txns", decode.TXN_COLUMNS)
    join_log = ledger.join_changelog(txns, heads)
    run_to_end([start(join_log, f"{ck}/join_changelog", sink_dir=f"{out_dir}/join_changelog")])
    pairs = spark.readStream.schema(join_log.schema).parquet(f"{out_dir}/join_changelog")
    state_dir = f"{out_dir}/totals_state"
    changelog_dir = f"{out_dir}/total_changelog"

    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_batch(spark, batch, state_dir, changelog_dir, batch_id)

    run_to_end([start(pairs, f"{ck}/totals", batch_fn=fold)])
    return read_totals(spark, state_dir)


def ledger_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reject table written by :func:`ledger_analytics_stream` under ``out_dir``."""
    heads, txns = (_stored_rejects(spark, f"{out_dir}/{sink}") for sink in ("heads", "txns"))
    return heads.unionByName(txns)

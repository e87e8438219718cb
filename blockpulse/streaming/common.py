"""Stream sources and idempotent per-batch writes shared by the streaming jobs.

Streams read a folder of Parquet files as they land (file source), keep their
progress in a checkpoint folder, and write results either with Spark's
exactly-once file sink or from ``foreachBatch`` into a folder per batch id
that a replay of the same batch overwrites.  Either way a stop and restart at
any batch boundary neither loses nor repeats output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blockpulse.session import read_or_empty

BATCH_COLUMN = "batch_id"


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a table of ``folder`` as its files land.

    The table is ``<table>.parquet`` (one file, or a folder of part files) and
    any later ``<table>-<suffix>.parquet`` beside it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}{{,-*}}.parquet")


def write_batch(df: DataFrame, out_dir: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``out_dir/batch_id=<id>``, replacing a replayed batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{out_dir}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All batches written by :func:`write_batch`, with their ``batch_id``."""
    return read_or_empty(spark, out_dir, f"{schema}, {BATCH_COLUMN} bigint")


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish, however long the backlog; raise the first failure."""
    for q in queries:
        q.awaitTermination()


def start(
    df: DataFrame,
    checkpoint: str,
    *,
    sink_dir: str | None = None,
    batch_fn=None,
    output_mode: str = "append",
    every: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` into a Parquet file sink or a ``foreachBatch`` function.

    The query ends with the available input, or looks for more at the interval
    ``every`` until it is stopped.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").start(sink_dir)

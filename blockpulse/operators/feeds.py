"""Cut captured feed reads into SSE events and payloads.

All steps are narrow (no shuffle): a read becomes its events with
``posexplode`` right after the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockpulse.functions import compute_once, sse

HEAD_FEED = "head"
TXN_FEED = "txn"

PAYLOAD_COLUMNS = ["feed", "chunk_id", "event_no", "conn_id", "received_at", "payload"]


def frame_events(frames: DataFrame, feed: str | Column) -> DataFrame:
    """Every event of every read, empty or not; ``feed`` is a name, or the column that holds it.

    Columns: ``feed, chunk_id, event_no, conn_id, received_at, event,
    event_bytes, max_line_bytes, oversize, payload``.  ``event_no`` is the
    1-based position of the event in its read; ``oversize`` is 'line',
    'event' or null; ``payload`` is null when the event has no data line.
    """
    exploded = frames.select(
        F.lit(feed).alias("feed"),
        "chunk_id",
        "conn_id",
        "received_at",
        F.posexplode(sse.split_events(F.col("body"))).alias("pos", "event"),
    )
    with_lines = exploded.select(
        "feed",
        "chunk_id",
        (F.col("pos") + 1).cast("int").alias("event_no"),
        "conn_id",
        "received_at",
        "event",
        sse.event_lines(F.col("event")).alias("lines"),
    )
    return compute_once(
        with_lines,
        ["feed", "chunk_id", "event_no", "conn_id", "received_at", "event"],
        {
            "event_bytes": sse.event_bytes(F.col("event")),
            "max_line_bytes": sse.max_line_bytes(F.col("lines")),
            "oversize": sse.oversize_reason(F.col("lines"), F.col("event")),
            "payload": sse.payload(F.col("lines")),
        },
    )


def payload_events(frames: DataFrame, feed: str | Column) -> DataFrame:
    """Events that carry a non-empty payload and keep within the size limits."""
    events = frame_events(frames, feed)
    return events.where(
        F.col("oversize").isNull() & F.col("payload").isNotNull() & (F.col("payload") != "")
    ).select(*PAYLOAD_COLUMNS)


def reportable_events(frames: DataFrame, feed: str) -> DataFrame:
    """Events to decode or to report as oversize, from one framing of the feed.

    ``raw`` is the payload, or the whole event text when the event is over a
    size limit; ``payload`` is then null and ``oversize`` says which limit.
    """
    events = frame_events(frames, feed)
    fits = F.col("oversize").isNull()
    return events.where(~fits | (F.col("payload") != "")).select(
        "feed",
        "chunk_id",
        "event_no",
        "conn_id",
        "received_at",
        "oversize",
        F.when(fits, F.col("payload")).alias("payload"),
        F.when(fits, F.col("payload")).otherwise(F.col("event")).alias("raw"),
    )


def sse_payloads(head_frames: DataFrame, txn_frames: DataFrame) -> DataFrame:
    """Data payloads of both feeds, one row per event, repeats kept."""
    return payload_events(head_frames, HEAD_FEED).unionByName(payload_events(txn_frames, TXN_FEED))


def oversize_events(frames: DataFrame, feed: str) -> DataFrame:
    """Events of one feed breaking the line or event size limit, with their text."""
    return frame_events(frames, feed).where(F.col("oversize").isNotNull())


def oversize_frames(head_frames: DataFrame, txn_frames: DataFrame) -> DataFrame:
    """Events over the feed's size limits, with reason and sizes."""
    cols = [
        "feed",
        "chunk_id",
        "event_no",
        F.col("oversize").alias("reason"),
        "event_bytes",
        "max_line_bytes",
    ]
    return oversize_events(head_frames, HEAD_FEED).select(*cols).unionByName(
        oversize_events(txn_frames, TXN_FEED).select(*cols)
    )

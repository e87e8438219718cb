"""Rebuild feed events when network reads cut them anywhere.

A connection's text arrives in numbered pieces; a cut may fall inside an event, a
line end or a character.  Neighbouring pieces are put together into blocks, and
each block is cut at its first and last *edge*: the end of a blank line after some
text, where one event surely ends and the next begins.  What lies between two
edges of a block is whole already and stays where it is.  Only the ends of blocks
move: the text after a block's last edge meets all that follows it up to the next
edge.  A busy connection is thus spread over as many tasks as it has blocks.

Bytes are handled as ISO-8859-1 characters until the events are whole, so cuts
inside a character do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockpulse.functions.sse import MAX_EVENT_BYTES
from blockpulse.operators.feeds import payload_events
from blockpulse.operators.ordered import carried_before
from blockpulse.session import materialize

BLOCK_BYTES = 1 << 16
#: Blocks, or reads, whose order is settled by one window.
NEIGHBOURS = 256

#: A character that ends no line: a CR only does so right before an LF.
_TEXT = r"(?:[^\r\n]|\r(?=\r))"
_EDGE = rf"{_TEXT}\r?\n\r?\n"
#: The longest beginning of an edge, in bytes.
_CONTEXT = 4

#: What numbers its own pieces.
_CONNECTION = ["feed", "conn_id"]


def _joined(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.decode(p["data"], "ISO-8859-1")), "")


def _blocks(pieces: DataFrame, block_bytes: int) -> DataFrame:
    """``(feed, conn_id, block, text, before)``: ``before`` is the beginning of an edge that the last block ends with."""
    means = pieces.groupBy("feed").agg(F.avg(F.octet_length("data")).alias("mean"))
    mean = means.agg(F.max("mean")).first()[0] or block_bytes
    size = max(int(block_bytes // mean), 1)
    at = F.col("piece_no") - 1
    block = F.floor(at / size)
    own = F.struct(block.alias("block"), F.lit(False).alias("context"), "piece_no", "data")
    end = F.struct((block + 1).alias("block"), F.lit(True).alias("context"), "piece_no", F.substring("data", -_CONTEXT, _CONTEXT).alias("data"))
    places = F.when(F.pmod(at, F.lit(size)) >= size - _CONTEXT, F.array(own, end)).otherwise(F.array(own))
    parts = pieces.select(*_CONNECTION, F.inline(places)).groupBy(*_CONNECTION, "block").agg(F.array_sort(F.collect_list(F.struct("piece_no", "context", "data"))).alias("parts"))
    before = _joined(F.filter("parts", lambda p: p["context"]))
    return parts.where(F.exists("parts", lambda p: ~p["context"])).select(
        *_CONNECTION, "block", _joined(F.filter("parts", lambda p: ~p["context"])).alias("text"), F.regexp_extract(before, rf"{_TEXT}(?:\r?\n)?\r?\z", 0).alias("before")
    )


def whole_reads(pieces: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Reads ``(feed, chunk_id, conn_id, received_at, body)`` of whole events from pieces ``(feed, conn_id, piece_no, data)``.

    Pieces are numbered from 1 per feed and connection, without gaps.  ``chunk_id`` is in the
    order of the text within a connection; ``received_at`` is null.  Text that holds
    more than an event may have between two edges is one oversize event and is left out.
    """
    split = _blocks(pieces, block_bytes).select(*_CONNECTION, "block", "before", F.concat("before", "text").alias("text"))
    # The search ends at the first edge; a split would look for edges in all of the text.
    split = split.select("*", F.regexp_extract("text", rf"(?s)\A.*?{_EDGE}", 0).alias("first"))
    has_edge = F.col("first") != ""
    head = F.substr(F.when(has_edge, F.col("first")).otherwise(F.col("text")), F.length("before") + 1)
    split = split.select(*_CONNECTION, "block", head.alias("head"), F.when(has_edge, F.substr("text", F.length("first") + 1)).alias("rest"))
    split = split.select("*", F.regexp_extract("rest", rf"(?s)\A.*{_EDGE}", 0).alias("whole"))
    split = split.select(*_CONNECTION, "block", "head", "whole", F.substr("rest", F.length("whole") + 1).alias("tail"))
    split = materialize(pieces.sparkSession, split, "feed_blocks")

    ends = split.select(*_CONNECTION, "block", F.floor(F.col("block") / NEIGHBOURS).alias("bucket"), "head", "tail", F.when(F.col("tail").isNotNull(), F.col("block")).alias("edge"))
    ends = carried_before(ends, _CONNECTION, "block", "edge", "opened", F.max, F.greatest)
    parts = ends.select(
        *_CONNECTION,
        F.inline(F.array(F.struct(F.coalesce("opened", F.lit(-1)).alias("opened"), "block", F.col("head").alias("text")), F.struct(F.col("block").alias("opened"), "block", F.col("tail").alias("text")))),
    ).where("text is not null")
    # An event without end must not be gathered: it is over the limit anyway.
    held = F.sum(F.length(F.translate("text", "\r\n", "")))
    endless = parts.groupBy(*_CONNECTION, "opened").agg(held.alias("held")).where(F.col("held") > MAX_EVENT_BYTES).drop("held")
    joined = parts.join(endless, [*_CONNECTION, "opened"], "left_anti").groupBy(*_CONNECTION, "opened").agg(F.array_sort(F.collect_list(F.struct("block", "text")))["text"].alias("texts"))
    # Far less text than the blocks; stored, it is put together once however often the reads are used.
    joined = materialize(pieces.sparkSession, joined.select(*_CONNECTION, "opened", F.array_join("texts", "").alias("text")), "feed_joins")
    reads = split.where("whole != ''").select(*_CONNECTION, (F.col("block") * 2).alias("chunk_id"), F.col("whole").alias("text")).union(
        joined.select(*_CONNECTION, F.col("opened") * 2 + 1, "text")
    )
    return reads.select("feed", "chunk_id", "conn_id", F.lit(None).cast("timestamp").alias("received_at"), F.encode("text", "ISO-8859-1").cast("string").alias("body"))


def split_feed_payloads(pieces: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Payloads of pieces ``(feed, conn_id, piece_no, data)``, numbered from 1 per feed and connection."""
    payloads = payload_events(whole_reads(pieces, block_bytes), F.col("feed"))
    read = [*_CONNECTION, "chunk_id"]
    # One row per read, stored: what comes before a read is summed up from these alone.
    counts = materialize(pieces.sparkSession, payloads.groupBy(*read).agg(F.count(F.lit(1)).alias("n")), "feed_counts")
    counts = counts.withColumn("bucket", F.floor(F.col("chunk_id") / NEIGHBOURS))
    earlier = carried_before(counts, _CONNECTION, "chunk_id", "n", "earlier", F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    placed = payloads.withColumn("place", F.row_number().over(Window.partitionBy(*read).orderBy("event_no")))
    return placed.join(earlier.select(*read, "earlier"), read).select(*_CONNECTION, (F.col("earlier") + F.col("place")).alias("payload_no"), "payload")

"""Server-sent-event framing as Spark column expressions.

A captured read (``body``) holds one or more SSE events.  Events are separated
by a blank line; each line of an event is ``data: ...``, ``id: ...``,
``event: ...`` or a ``:`` comment.  Only ``data`` lines carry payload text:
the data lines of one event are joined with a newline into one payload.

Everything here is a built-in expression, so framing runs inside whole-stage
code generation on the executors next to the Parquet scan, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size limits of the feed: a line over MAX_LINE_BYTES or an event over
# MAX_EVENT_BYTES (UTF-8 bytes) breaks the feed's framing rules.
MAX_LINE_BYTES = 262_144
MAX_EVENT_BYTES = 524_288

# Event separator (a blank line once CRLF became LF) and line separator.
EVENT_SEPARATOR = "\n\n"
LINE_SEPARATOR = "\n"
DATA_PREFIX = "data:"


def normalise_newlines(body: Column) -> Column:
    """Turn CRLF line endings into LF."""
    return F.regexp_replace(body, "\r\n", "\n")


def split_events(body: Column) -> Column:
    """Array of the raw event texts of one read, in order, empty ones kept.

    A final event without a closing blank line is kept as an event too.
    """
    return F.split(normalise_newlines(body), EVENT_SEPARATOR, -1)


def event_lines(event: Column) -> Column:
    """Array of the lines of one event."""
    return F.split(event, LINE_SEPARATOR, -1)


def event_bytes(event: Column) -> Column:
    """UTF-8 size of an event, lines joined by LF, without the blank line or a last line's end."""
    return (F.octet_length(event) - F.when(event.endswith(LINE_SEPARATOR), 1).otherwise(0)).cast("bigint")


def max_line_bytes(lines: Column) -> Column:
    """UTF-8 size of the longest line, without its terminator."""
    return F.array_max(F.transform(lines, lambda line: F.octet_length(line))).cast("bigint")


def oversize_reason(lines: Column, event: Column) -> Column:
    """'line', 'event' or null, by the feed's size limits."""
    return (
        F.when(max_line_bytes(lines) > MAX_LINE_BYTES, F.lit("line"))
        .when(event_bytes(event) > MAX_EVENT_BYTES, F.lit("event"))
    )


def data_texts(lines: Column) -> Column:
    """Texts of the ``data:`` lines, one optional leading space removed."""
    data = F.filter(lines, lambda line: line.startswith(DATA_PREFIX))
    return F.transform(
        data,
        lambda line: F.regexp_replace(F.substring(line, len(DATA_PREFIX) + 1, 1 << 30), "^ ", ""),
    )


def payload(lines: Column) -> Column:
    """The event's data payload, or null when it has no ``data:`` line."""
    texts = data_texts(lines)
    return F.when(F.size(texts) > 0, F.array_join(texts, LINE_SEPARATOR))

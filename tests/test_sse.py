"""SSE framing: events, data lines, payloads and size limits."""

import datetime as dt

from blockpulse.functions import sse
from blockpulse.operators import feeds

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def frames(spark, bodies):
    rows = [(i + 1, 7, T0, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "chunk_id bigint, conn_id bigint, received_at timestamp, body string")


def payloads(spark, bodies):
    out = feeds.payload_events(frames(spark, bodies), "txn").collect()
    return sorted((r.chunk_id, r.event_no, r.payload) for r in out)


def test_events_split_at_blank_lines_and_keep_unterminated_last(spark):
    got = payloads(spark, ['data: {"a":1}\n\ndata: {"b":2}'])
    assert got == [(1, 1, '{"a":1}'), (1, 2, '{"b":2}')]


def test_crlf_multiline_data_and_ignored_lines(spark):
    body = 'id: 5\r\nevent: txn\r\n: note\r\ndata: {"a":\r\ndata:1}\r\n\r\n'
    assert payloads(spark, [body]) == [(1, 1, '{"a":\n1}')]


def test_comment_only_and_empty_data_give_no_row_but_count_as_events(spark):
    body = ": keepalive\n\ndata:\n\ndata: x\n\n"
    assert payloads(spark, [body]) == [(1, 3, "x")]


def test_only_one_leading_space_removed(spark):
    assert payloads(spark, ["data:   x  \n\n"]) == [(1, 1, "  x  ")]


def test_oversize_line_and_event(spark):
    long_line = "data: " + "a" * (sse.MAX_LINE_BYTES + 1)
    big_event = "\n".join(["data: " + "b" * 200_000] * 3)
    ok = "data: ok"
    df = frames(spark, [long_line + "\n\n" + ok + "\n\n", big_event + "\n\n"])
    over = {(r.chunk_id, r.event_no): (r.reason, r.event_bytes, r.max_line_bytes) for r in feeds.oversize_frames(df.limit(0), df).collect()}
    assert over[(1, 1)][0] == "line"
    assert over[(1, 1)][2] == len(long_line)
    assert over[(2, 1)] == ("event", len(big_event), 200_006)
    assert payloads(spark, [long_line + "\n\n" + ok + "\n\n", big_event + "\n\n"]) == [(1, 2, "ok")]


def test_sizes_count_utf8_bytes(spark):
    text = "data: " + "é" * (sse.MAX_LINE_BYTES // 2)
    df = frames(spark, [text])
    over = feeds.oversize_frames(df.limit(0), df).collect()
    assert len(over) == 1 and over[0].max_line_bytes == len(text.encode("utf-8"))


from hypothesis import given, settings
from hypothesis import strategies as st

# Made-up payload text for the test: printable characters without line breaks.
payload_text = st.text(st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(payload_text, min_size=1, max_size=3), min_size=1, max_size=5), st.booleans())
def test_framing_round_trip(spark, events, crlf):
    """Events written as SSE frames come back as the same payloads, in order."""
    newline = "\r\n" if crlf else "\n"
    body = "".join(
        ": note" + newline + "".join(f"data: {line}" + newline for line in lines) + newline for lines in events
    )
    got = payloads(spark, [body])
    expected = [(1, i + 1, "\n".join(lines)) for i, lines in enumerate(events) if "\n".join(lines) != ""]
    assert got == expected

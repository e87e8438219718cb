"""Events rebuilt from pieces equal those of the uncut text, wherever the cuts fall."""

import random

from pyspark.sql import functions as F

from blockpulse.operators.feeds import payload_events
from blockpulse.operators.pieces import split_feed_payloads

# Made up for the test: line ends of both kinds, lone CRs, runs of blank lines, characters of several bytes.
PARTS = ["data: é€😀\n\n", "data: a\r\n\r\n", "data:b\ndata: c\r\n\n", "\n", "\r\n", "\r", "id: 7\n\n", "data: x\r\r\n\n", "data:\n\n", "\n\n\n", ": note\ndata: y\n\r\n"]


def expected(spark, texts):
    reads = spark.createDataFrame([(c, c, None, t) for c, t in texts.items()], "chunk_id bigint, conn_id bigint, received_at timestamp, body string")
    rows, n = [], dict.fromkeys(texts, 0)
    for r in sorted(payload_events(reads, "txn").collect(), key=lambda r: (r.conn_id, r.event_no)):
        n[r.conn_id] += 1
        rows.append(("txn", r.conn_id, n[r.conn_id], r.payload))
    return rows


def pieces(spark, texts, size):
    rows = [("txn", c, i // size + 1, t.encode()[i : i + size]) for c, t in texts.items() for i in range(0, len(t.encode()), size)]
    random.Random(size).shuffle(rows)
    return spark.createDataFrame(rows, "feed string, conn_id bigint, piece_no bigint, data binary")


def test_payloads_do_not_depend_on_the_cuts(spark):
    rng = random.Random(5)
    texts = {c: "".join(rng.choice(PARTS) for _ in range(150)) for c in (1, 2)} | {3: "\n" * 50, 4: "data: no end"}
    wanted = expected(spark, texts)
    assert len(wanted) > 100
    for size, block in ((1, 16), (3, 8), (7, 7), (50, 200)):
        got = split_feed_payloads(pieces(spark, texts, size), block)
        assert sorted(map(tuple, got.collect())) == wanted, size


def test_events_over_the_limits_give_no_payload(spark):
    line = "data: " + "z" * 200_000 + "\n"
    texts = {1: "data: a\n\n" + line * 2 + "\n" + line * 3 + "\ndata: b\n\n"}
    wanted = expected(spark, texts)
    assert [len(r[3]) for r in wanted] == [1, 400_001, 1]
    assert sorted(map(tuple, split_feed_payloads(pieces(spark, texts, 4096)).collect())) == wanted


def test_no_pieces_give_no_payloads(spark):
    assert split_feed_payloads(pieces(spark, {}, 1)).count() == 0


def test_feeds_share_a_pass_but_not_their_numbers(spark):
    texts = {1: "data: a\n\ndata: b\n\n", 2: "data: c\n\n"}
    txn = pieces(spark, texts, 3)
    both = txn.union(txn.withColumn("feed", F.lit("head")))
    # Pieces without feed or connection belong to no text.
    lost = txn.withColumn("feed", F.lit(None).cast("string")).union(txn.withColumn("conn_id", F.lit(None).cast("bigint")))
    got = split_feed_payloads(both.union(lost), 8)
    # The blocks and the joined ends are read once, and the numbers of payloads per read twice.
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 4
    wanted = expected(spark, texts)
    assert sorted(map(tuple, got.collect())) == [("head", *r[1:]) for r in wanted] + wanted

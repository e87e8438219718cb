"""Removal of long repeats against brute force over all strings."""

import time
from collections import Counter
from hashlib import sha256

from blockpulse.llm.suffix_index import remove_long_repeats, unrepeated_bytes


def brute_force(texts, length):
    """Bytes, removed bytes, removed stretches and the rest of each text."""
    data = [(t or "").encode() for t in texts]
    held = Counter(hash(d[i : i + length]) for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone, until = bytearray(len(d)), 0
        for i in range(len(d) - length + 1):
            if held[hash(d[i : i + length])] > 1:
                low = max(i, until)
                gone[low : i + length] = b"\1" * (i + length - low)
                until = i + length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up(spark, odd_docs):
    """More made-up texts: runs of one letter, long periods, and copies that differ in one character beyond ASCII."""
    base = max((r.text for r in odd_docs.collect() if r.text), key=len)
    more = ["a" * 700, "b" * 400, "abcdefg" * 90, base[100:900] + "é" + base[901:1500], "é" * 350, base[3000:3399], base[3000:3400], base[5000:5600] + base[2000:2450]]
    return odd_docs.union(spark.createDataFrame([(None, t, "xx", "a", 0, f"m{i}") for i, t in enumerate(more)], odd_docs.schema))


def test_removal_equals_brute_force(spark, odd_docs):
    docs = made_up(spark, odd_docs).withColumnRenamed("size", "n_spans").withColumnRenamed("lang", "known")
    rows = docs.collect()
    for length, batches in ((400, 2), (160, 5)):
        expected = {r.key: e for r, e in zip(rows, brute_force([r.text for r in rows], length))}
        result = remove_long_repeats(docs, length, batches)
        assert {r.key: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in result.collect()} == expected
    assert remove_long_repeats(docs.limit(0)).count() == 0


def test_query_equals_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    expected = {r.doc_id: (*e[:3], sha256(e[3]).hexdigest()) for r, e in zip(docs, brute_force([r.text for r in docs], 400))}
    assert {r[0]: tuple(r[1:]) for r in unrepeated_bytes(spark, sf0001).collect()} == expected
    assert any(0 < e[1] < e[0] for e in expected.values())


def test_steps_leave_no_shuffle_files(spark, odd_docs):
    def files():
        return {f for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}

    before = files()
    result = remove_long_repeats(made_up(spark, odd_docs))
    until = time.monotonic() + 20  # Spark deletes them in the background
    while files() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not files() - before
    assert result.count() == made_up(spark, odd_docs).count()

"""Near copies and repeated passages against brute force on made-up rows."""

import re
from collections import Counter
from hashlib import sha256

import pytest

from blockpulse.llm import near_copies
from blockpulse.llm.components import connected_components
from blockpulse.llm.near_copies import band_plan, drop_near_copies, near_copy_groups, near_copy_links
from blockpulse.llm.repeats import deduplicated_passages, remove_repeats

LAST = (1 << 63) - 1


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def grams(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_band_plan_keeps_the_recall():
    bands, rows = band_plan(0.8, 0.99, 256)
    assert bands * rows <= 256 and 1 - (1 - 0.8**rows) ** bands >= 0.99


def test_links_equal_brute_force(odd_docs):
    docs = [(LAST if r.doc_id is None else r.doc_id, grams(r.text), r.text) for r in odd_docs.collect()]
    expected = {}
    for i, (doc, held, text) in enumerate(docs):
        if held:
            expected[doc, text] = sum(j != i and len(held & other) >= 0.8 * len(held | other) for j, (_, other, _) in enumerate(docs) if other)
    hashes = {r.h: r.text for r in odd_docs.selectExpr("xxhash64(text) h", "text").collect()}
    got = near_copy_groups(odd_docs).collect()
    assert {(r.id, hashes[r.text_hash]): r.n_links for r in got} == expected
    assert {r.group_id for r in got if r.id in (1, 2, 3)} == {1}


def test_registered_links_keep_those_of_null_ids(odd_docs, scratch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    got = Counter((r.doc_id, r.group_id, r.n_links) for r in near_copy_links(odd_docs.sparkSession, scratch).collect())
    assert got[None, 1, 3] == 1 and got[None, None, 0] == 1 and got[3, 1, 3] == 1 and got[6, 6, 0] == 1
    assert sum(got.values()) == odd_docs.count()


def test_blocks_are_bounded_in_bytes(spark, monkeypatch):
    # Made-up near copies: one word differs between neighbours, so all lie in one group.
    docs = spark.createDataFrame([(i, " ".join("changed" if k == i else f"w{k}" for k in range(200))) for i in range(12)], "doc_id long, text string")
    whole = {tuple(r) for r in near_copy_groups(docs).select("id", "group_id", "n_links").collect()}
    monkeypatch.setattr(near_copies, "BLOCK_BYTES", 3000)
    assert {tuple(r) for r in near_copy_groups(docs).select("id", "group_id", "n_links").collect()} == whole == {(i, 0, 11) for i in range(12)}


def test_text_ids_are_refused(odd_docs):
    for operator in (near_copy_groups, remove_repeats):
        with pytest.raises(TypeError, match="whole numbers"):
            operator(odd_docs, id_column="key")


def test_one_copy_stays(odd_docs):
    kept = drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids == Counter([1, 4, 5, 6, 7, 8, 9, 10, 11, 12, 12, None])
    assert drop_near_copies(odd_docs.limit(0)).count() == 0


def test_repeats_equal_brute_force(odd_docs):
    rows = sorted(odd_docs.collect(), key=lambda r: LAST if r.doc_id is None else r.doc_id)
    first = {}
    for r in rows:
        w = words(r.text)
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), r.doc_id)
    expected = []
    for r in rows:
        w, gone = words(r.text), set()
        for i in range(len(w) - 49):
            if first[tuple(w[i : i + 50])] != r.doc_id:
                gone.update(range(i, i + 50))
        expected.append((r.key, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    got = remove_repeats(odd_docs)
    assert got.columns == [*odd_docs.columns, "n_words", "n_removed"]
    assert sorted((r.key, r.n_words, r.n_removed, words(r.text)) for r in got.collect()) == sorted(expected)
    assert remove_repeats(odd_docs.limit(0)).count() == 0


def test_registered_passages_equal_brute_force(spark, sf0001):
    first, expected = {}, {}
    for r in sorted(spark.read.parquet(f"{sf0001}/documents.parquet").collect(), key=lambda r: r.doc_id):
        w, gone = words(r.text), set()
        for i in range(len(w) - 49):
            if first.setdefault(tuple(w[i : i + 50]), r.doc_id) != r.doc_id:
                gone.update(range(i, i + 50))
        expected[r.doc_id] = len(w), len(gone), sha256(" ".join(x for i, x in enumerate(w) if i not in gone).encode()).hexdigest()
    assert {r[0]: tuple(r[1:]) for r in deduplicated_passages(spark, sf0001).collect()} == expected


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(7, 7), (90, 90), (99, 95)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {i: 0 if i <= 20 else 21 for i in range(41)} | {90: 90, 95: 95, 99: 95}

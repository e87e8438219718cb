"""The filter audit against an order-by-order simulation on made-up rows."""

import re
from itertools import permutations
from math import factorial

from blockpulse.llm.filter_audit import audit_filters, filter_interactions, path_counts

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failures(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        letter
        for letter, fails in {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": copy,
        }.items()
        if fails
    }


def simulate(rows, labels):
    """Every order applied document by document; ``rows`` are (id, text, source)."""
    seen, docs = set(), {}
    for doc, text, source in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        docs.setdefault(source or "", []).append((failures(text or "", (text or "") in seen), labels.get(doc, (0, 0))))
        seen.add(text or "")
    out = {}
    for part, held in docs.items():
        totals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = held
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                totals[f] += len(gone)
                fails = sum(f in d[0] for d in held)
                out[part, "".join(order), step] = [len(left), len(gone), fails - len(gone), sum(d[0] == {f} for d in held), sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(totals[order[step - 1]])
    return out


def table(result):
    return {(r.part, r.filter_order, r.step): [*(r[c] for c in COLUMNS), r.shapley] for r in result.collect()}


def test_every_order_is_counted_once():
    counts = path_counts(4)
    assert sum(w for (state, _), w in counts.items() if state == 0) == factorial(4)
    assert counts[0b0011, 2] == 2 * 1


def test_audit_equals_simulation(spark, odd_docs):
    # Made-up texts that fail one filter each, and all of them.
    more = [(100, "Loud " * 20, "a"), (101, " ".join(f"w{i}" for i in range(60)) + " 5% off", "c"), (102, "# A A A", None), (103, "", "a")]
    extra = spark.createDataFrame([(*r[:2], "xx", r[2], 0, "k") for r in more], odd_docs.schema)
    docs = odd_docs.union(extra).withColumnRenamed("size", "quality").withColumnRenamed("key", "failed")
    marks = {1: (1, 0), 2: (1, 1), 11: (0, 1), 101: (1, 0), 102: (0, 1)}
    labels = spark.createDataFrame([(k, *v) for k, v in marks.items()], "doc_id long, quality int, toxic int")
    rows = [(r.doc_id, r.text, r.source) for r in docs.collect()]
    assert table(audit_filters(docs, labels)) == simulate(rows, marks)
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_query_equals_simulation(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    assert table(filter_interactions(spark, sf0001)) == simulate([tuple(r) for r in docs], labels)

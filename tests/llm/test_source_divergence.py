"""Source divergence against exact brute force, on made-up rows and on small tables."""

import re
from collections import Counter, defaultdict
from random import Random

from blockpulse.llm.source_divergence import document_sources, source_divergence
from blockpulse.llm.transducer import Transducer


def terms_of(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(rows, top=200):
    """``rows`` are (text, lang, source)."""
    texts, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source, terms = lang or "", source or "", terms_of(text)
        texts[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in texts[lang].items() if n >= 3]
        usual = sum((counts[lang, s] for s in sources), Counter())

        def shares(held):
            total = sum(held[t] for t in kept)
            return {t: 1 + 10**9 * (held[t] + 1) // (total + len(kept)) for t in kept}

        def far(p, q):
            return (p - q) ** 2 // q

        by_source, whole = {s: shares(counts[lang, s]) for s in sources}, shares(usual)
        for s, p in by_source.items():
            pairs = [(-sum(far(p[t], q[t]) for t in kept), o.encode(), o) for o, q in by_source.items() if o != s]
            terms = [(-far(p[t], whole[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, held in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(held, 1)}
    return out


def rows_of(result):
    rows = [tuple(r) for r in result.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_transducer_gives_ordinals():
    draw = Random(5)
    words = sorted({bytes(draw.choices(b"abc\xc3", k=draw.randrange(7))) for _ in range(400)})
    machine = Transducer.build(words)
    walker = machine.walker()
    import numpy as np

    asked = [*words, b"abcabcabc", b"x", b"abq"]
    data, ends = np.frombuffer(b"".join(asked), dtype=np.uint8), np.cumsum([len(w) for w in asked])
    state, ordinal = walker.walk(data, np.concatenate(([0], ends[:-1])), ends, np.full(len(asked), walker.start), np.zeros(len(asked), dtype=np.int64))
    assert walker.final[state].tolist() == [True] * len(words) + [False] * 3
    assert ordinal[: len(words)].tolist() == list(range(len(words)))
    assert len(machine.final) < sum(len(w) for w in words) / 3


def test_divergence_equals_brute_force(spark, odd_docs):
    # Made-up texts with accents, digits inside words, a language without kept terms, and sources in odd order.
    more = [("Été ÉTÉ été a1b a_b", "fr", s) for s in ("é", "z", None, "z")] + [("rare words only", "de", "a"), ("none", "de", "b"), ("", "it", "a")]
    extra = spark.createDataFrame([(i, t, lang, s, 0, "k") for i, (t, lang, s) in enumerate(more)], odd_docs.schema)
    docs = odd_docs.union(extra).withColumnRenamed("size", "number").withColumnRenamed("key", "term")
    expected = brute_force([(r.text, r.lang, r.source) for r in docs.collect()])
    assert rows_of(source_divergence(docs)) == expected
    assert rows_of(source_divergence(docs, listed=20)) == expected  # most terms are counted by the shuffle
    assert source_divergence(docs.limit(0)).count() == 0


def test_query_equals_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang", "source").collect()
    assert rows_of(document_sources(spark, sf0001)) == brute_force([tuple(r) for r in docs])

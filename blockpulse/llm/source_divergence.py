"""Compare the word use of each source with the other sources of its language.

A term is a run of letters (ASCII letters in lower case, and all characters
beyond ASCII).  A language keeps the terms found in at least three of its texts.
Every source gets a smoothed share for each kept term, in billionths.  The
divergence of share ``p`` from share ``q`` is ``(p - q)^2 / q``, as in a
chi-square test, in whole numbers throughout.

Method: a minimal acyclic transducer as vocabulary.

1. A first pass counts the texts that hold each term.  The kept terms are sorted
   and numbered in that order.
2. A minimal acyclic transducer is built from the sorted terms
   (:mod:`blockpulse.llm.transducer`).  Its path sums are the terms' ordinals.
3. All text streams through the transducer once more, which counts ordinals per
   language and source without handling a single term as text.
4. Shares and divergences follow from those counts.  Ordinals break ties, as
   they follow the terms' byte order.

The transducer holds the ``listed`` terms that most texts hold, so its size is
bounded however large the vocabulary grows.  Rarer words leave the stream as text
and are counted by a shuffle, where none of them can be a hot key.

Divergence between two sources needs every kept term, also those that neither
uses.  It is summed in blocks of terms, each a small table of sources by terms,
and a block returns one sum for each pair of sources.

Defined results: null texts, languages and sources count as empty; a source
whose texts hold no kept term still gets its rows for other sources; a language
that keeps no terms gives divergences of 0; repeated rows count each time; an
empty table gives no rows.  Columns besides the named ones are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockpulse.llm.transducer import Transducer
from blockpulse.llm.words import Words, mix, split_words, text_slices
from blockpulse.session import materialize, table_path

LEAST_TEXTS = 3
#: Terms held by the transducer; about 50 MB per task.
LISTED = 1 << 19
#: Term rows that a source reports.
TOP_TERMS = 200

_LETTERS = np.array([c | 0x20 if chr(c).isalpha() and c < 128 else c if c > 127 else 0x20 for c in range(256)], dtype=np.uint8)
_SLICE = 1 << 22
#: Rows of the sorted vocabulary compared at once, as a power of two.
_BLOCK_BITS = 11
#: A smoothed share in billionths.  Counts whose product does not fit 64 bits take the slower decimal way.
_SHARE = """1 + case when {n} < 9000000000 then 1000000000L * ({n} + 1L) div greatest({total} + {size}, 1L)
    else cast(1000000000 as decimal(20,0)) * ({n} + 1) div cast({total} + {size} as decimal(20,0)) end"""


def _texts_of(words: Words, at: np.ndarray) -> pa.Array:
    """The given words as an Arrow column."""
    sizes = words.end[at] - words.begin[at]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    place = np.repeat(words.begin[at] - ends[:-1], sizes) + np.arange(ends[-1])
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(words.data[place]))).cast(pa.string())


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key first stands, and how often it does."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, dtype=np.int64)
    return order[starts], np.diff(np.append(starts, len(keys)))


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A column as numbers, and the values they stand for."""
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.uint64), coded.dictionary


def _term_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow step: texts of this slice that hold each term, per language."""
    for part in text_slices(batches, "text", _SLICE):
        words = split_words(part.column("text"), _LETTERS)
        once, _ = _grouped(mix(words.ids) + words.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        code, langs = _codes(part.column("lang"))
        code = code[words.text[once]]
        first, texts = _grouped(mix(words.ids[once]) + code * np.uint64(0x9E3779B97F4A7C15))
        yield pa.RecordBatch.from_arrays([langs.take(pa.array(code[first].astype(np.int64))), _texts_of(words, once[first]), pa.array(texts)], ["lang", "term", "texts"])


def vocabulary(texts: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """Kept terms ``(lang, term, texts, number)``; numbers rise with language and term."""
    counted = texts.mapInArrow(_term_texts, "lang string, term string, texts long").groupBy("lang", "term").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least_texts)
    # Ranges of terms follow each other, and so do the numbers given within and across them.
    ordered = counted.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term").withColumn("number", F.monotonically_increasing_id())
    return materialize(texts.sparkSession, ordered, "vocabulary")


def _recount(machine: Transducer, numbers: np.ndarray, complete: bool):
    """Arrow step: occurrences per language, source and term number; unlisted words keep their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walker = machine.walker()
        for part in text_slices(batches, "text", _SLICE):
            words = split_words(part.column("text"), _LETTERS)
            (lang, langs), (source, sources) = _codes(part.column("lang")), _codes(part.column("source"))
            # All words of a language begin where its name has led.
            names = np.frombuffer("".join(f"{x}\0" for x in langs.to_pylist()).encode() or b"\0", dtype=np.uint8)
            ends = np.cumsum([len(x.encode()) + 1 for x in langs.to_pylist()]).astype(np.int64)
            begins = np.concatenate(([0], ends[:-1])).astype(np.int64)[: len(ends)]
            state, ordinal = walker.walk(names, begins, ends, np.full(len(ends), walker.start, dtype=np.int32), np.zeros(len(ends), dtype=np.int64))
            of = lang[words.text].astype(np.int64)
            state, ordinal = walker.walk(words.data, words.begin, words.end, state[of], ordinal[of])
            listed = walker.final[state]
            group = (lang * np.uint64(len(sources)) + source)[words.text]
            for some, known in ((np.flatnonzero(listed), True), (np.flatnonzero(~listed), False)):
                if not len(some) or (complete and not known):
                    continue
                word = ordinal[some].astype(np.uint64) if known else words.ids[some]
                first, n = _grouped(mix(word) + group[some] * np.uint64(0x9E3779B97F4A7C15))
                at = some[first]
                text = pa.array(words.text[at])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("lang").take(text), part.column("source").take(text), pa.array(n),
                        pa.array(numbers[ordinal[at]]) if known else pa.nulls(len(at), pa.int64()),
                        pa.nulls(len(at), pa.string()) if known else _texts_of(words, at),
                    ],
                    ["lang", "source", "n", "number", "term"],
                )

    return run


def term_counts(texts: DataFrame, terms: DataFrame, listed: int = LISTED) -> DataFrame:
    """Occurrences ``(lang, source, number, n)`` of the kept terms."""
    size = terms.count()
    complete = size <= listed
    held = terms if complete else terms.orderBy(F.desc("texts"), "number").limit(listed)
    rows = held.select(F.concat("lang", F.lit("\0"), "term").alias("word"), "number").orderBy("number").toArrow()
    machine = Transducer.build(word.as_py().encode() for word in rows.column("word"))
    counted = texts.mapInArrow(_recount(machine, rows.column("number").to_numpy(), complete), "lang string, source string, n long, number long, term string")
    if complete:
        return counted.groupBy("lang", "source", "number").agg(F.sum("n").alias("n"))
    counted = counted.groupBy("lang", "source", "number", "term").agg(F.sum("n").alias("n"))
    rest = terms.select("lang", "term", F.col("number").alias("later"))
    return counted.join(rest, ["lang", "term"], "left").select("lang", "source", F.coalesce("number", "later").alias("number"), "n").where("number is not null")


def _compare(counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Sum of divergences between all sources of a language over one block of terms."""
    names = groups.column("source").to_pylist()
    place = {name: i for i, name in enumerate(names)}
    term, column = np.unique(counts.column("number").to_numpy(), return_inverse=True)
    shares = np.repeat(groups.column("unused").to_numpy()[:, None], len(term), axis=1)
    shares[np.array([place[s] for s in counts.column("source").to_pylist()], dtype=np.int64), column] = counts.column("share").to_numpy()
    sums = [((row - shares) ** 2 // shares).sum(axis=1) for row in shares]
    others = [(i, j) for i in range(len(names)) for j in range(len(names)) if i != j]
    lang = groups.column("lang").take(pa.array(np.zeros(len(others), dtype=np.int64)))
    return pa.table({
        "lang": lang, "source": pa.array([names[i] for i, _ in others], pa.string()), "item": pa.array([names[j] for _, j in others], pa.string()),
        "value": pa.array([int(sums[i][j]) for i, j in others], pa.int64()),
    })


def source_divergence(
    docs: DataFrame, least_texts: int = LEAST_TEXTS, listed: int = LISTED, top_terms: int = TOP_TERMS, text_column: str = "text", lang_column: str = "lang", source_column: str = "source"
) -> DataFrame:
    """Rows ``(lang, source, part, item, value, rank)``, ranked from 1 by falling value per source and part.

    Part ``pair``: ``item`` is another source of the language and ``value`` how far
    this source's word use lies from it.  Part ``term``: ``item`` is a term that the
    source uses more than its language does, and ``value`` how much that adds to
    their divergence; the first ``top_terms`` are reported.
    """
    spark = docs.sparkSession
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text_column, "text"), (lang_column, "lang"), (source_column, "source"))])
    terms = vocabulary(texts, least_texts)
    counts = materialize(spark, term_counts(texts, terms, listed), "term-counts")

    sizes = terms.groupBy("lang").agg(F.count("*").alias("size"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(sizes, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["size", "total"])
    groups = materialize(spark, groups, "source-totals")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", F.expr(_SHARE.format(n="n", total="total", size="size")))

    usual = counts.groupBy("lang", "number").agg(F.sum("n").alias("all_n"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("all_total"))
    more = shares.join(usual, ["lang", "number"]).join(langs, "lang").withColumn("usual", F.expr(_SHARE.format(n="all_n", total="all_total", size="size")))
    more = more.where("share > usual").select("lang", "source", "number", F.expr("(share - usual) * (share - usual) div usual").alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "number")
    top = more.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    top = top.join(terms.select("number", "term"), "number").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")

    block = F.shiftright("number", _BLOCK_BITS).alias("block")
    # One more block without terms, so that languages that keep none are compared too.
    blocks = terms.select("lang", block).union(groups.select("lang", F.lit(-1).cast("long"))).distinct()
    sides = groups.withColumn("unused", F.expr(_SHARE.format(n="0", total="total", size="size"))).join(blocks, "lang").select("lang", "block", "source", "unused")
    used = shares.select("lang", block, "source", "number", "share")
    summed = used.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block")).applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    far = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(far).alias("rank")).union(top)


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ in their words, per language."""
    return source_divergence(spark.read.parquet(table_path(tables_dir, "documents")).select("text", "lang", "source"))

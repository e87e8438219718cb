"""Tell a text's language by rank-order n-gram profiles.

Each language's profile is the list of its most frequent letter n-grams (one to
three letters, with word edges), counted over all texts known to be in it.  A
text's own list is compared with every profile: each n-gram is as far out of
place as its ranks differ, or as far as a profile is long if the profile lacks
it.  The least total distance wins.

Defined results: a null text, or one without letters, is ``und`` with score 0;
rows with a null language are not learned from; of equally near languages the
first in code-point order wins; with nothing to learn from, every text is
``und``; an empty table gives an empty table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockpulse.llm.words import text_slices
from blockpulse.session import table_path

#: N-grams in a profile.
LENGTH = 300
UNKNOWN = "und"

_SLICE = 1 << 19
_TEXTS = 1 << 13  # texts in a slice at most: 13 bits of a counting key


@cache
def _letters() -> np.ndarray:
    """For each code point, 16 bits that stand for it, or 0 if it is no letter."""
    points = np.arange(0x110000, dtype=np.uint32)
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return np.where(letter, np.maximum(points & 0xFFFF, 1), 0).astype(np.uint16)


def gram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, n-gram and count of all distinct n-grams of each text, in order of text and n-gram."""
    texts = pc.utf8_lower(texts.fill_null(""))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), " ")[0].as_py() or ""
    code = _letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)]
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(ends, prepend=0))[: len(code)]
    # One blank between words; the blank after a text belongs to it.
    keep = np.ones(len(code), dtype=bool)
    keep[1:] = (code[1:] > 0) | (code[:-1] > 0)
    code, owner = np.concatenate((code[keep], np.zeros(2, dtype=np.uint16))).astype(np.uint64), owner[keep]
    one, two, three = code[:-2], code[1:-1], code[2:]
    base = owner << np.uint64(51)
    pair = one << np.uint64(16) | two
    letters, inner = one > 0, two > 0
    grams = np.concatenate(
        (
            (base | one)[letters],
            (base | np.uint64(1 << 48) | pair)[letters | inner],
            (base | np.uint64(2 << 48) | pair << np.uint64(16) | three)[inner & (letters | (three > 0))],
        )
    )
    grams.sort()
    starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))) if len(grams) else np.zeros(0, dtype=np.int64)
    counts = np.diff(np.append(starts, len(grams)))
    grams = grams[starts]
    return (grams >> np.uint64(51)).astype(np.int64), grams & np.uint64((1 << 51) - 1), counts


def top_grams(text: np.ndarray, count: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each text's ``length`` most frequent n-grams, and their ranks; ties go by n-gram."""
    at = np.arange(len(text), dtype=np.uint64)
    # 13 bits of text, 25 of the count from above, 26 of the position; one sort orders all.
    rare = np.uint64((1 << 25) - 1) - np.minimum(count, (1 << 25) - 1).astype(np.uint64)
    order = np.sort(text.astype(np.uint64) << np.uint64(51) | rare << np.uint64(26) | at) & np.uint64((1 << 26) - 1)
    order = order.astype(np.int64)
    first = np.searchsorted(text, text[order])
    rank = np.arange(len(order)) - first
    return order[rank < length], rank[rank < length]


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, column, _SLICE):
        for low in range(0, part.num_rows, _TEXTS):
            yield part.slice(low, _TEXTS)


def _add_up(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    gram, where = np.unique(np.concatenate(grams), return_inverse=True)
    return gram, np.bincount(where, weights=np.concatenate(counts)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow step: the task's n-gram counts for each language."""
    held = defaultdict(lambda: ([], []))
    for part in _slices(batches, "text"):
        text, gram, count = gram_counts(part.column("text"))
        coded = part.column("lang").dictionary_encode()
        of = coded.indices.to_numpy(zero_copy_only=False)[text]
        for i, lang in enumerate(coded.dictionary.to_pylist()):
            grams, counts = held[lang]
            new = _add_up([gram[of == i]], [count[of == i]])
            grams.append(new[0])
            counts.append(new[1])
            if len(grams) > 32:
                held[lang] = tuple([x] for x in _add_up(grams, counts))
    for lang, (grams, counts) in held.items():
        gram, count = _add_up(grams, counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(count)], ["lang", "gram", "count"])


def language_profiles(texts: DataFrame, text_column: str = "text", language_column: str = "lang", length: int = LENGTH) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams, most frequent first.

    What comes to the driver is ``length`` numbers for each language.
    """
    known = texts.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull()).select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    counted = known.mapInArrow(_count, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "gram"))).where(F.col("rank") <= length)
    profiles = defaultdict(list)
    for lang, gram in ranked.orderBy("lang", "rank").select("lang", "gram").toLocalIterator():
        profiles[lang].append(gram)
    return {lang: np.array(grams, dtype=np.uint64) for lang, grams in sorted(profiles.items())}


def distances(texts: pa.Array, profiles: dict[str, np.ndarray], length: int = LENGTH) -> np.ndarray:
    """Mean out-of-place distance of each text to each profile, from 0 to 1; NaN for texts without letters."""
    text, gram, count = gram_counts(texts)
    at, rank = top_grams(text, count, length)
    known = np.unique(np.concatenate(list(profiles.values())))
    places = np.full((len(known) + 1, len(profiles)), -1, dtype=np.int64)
    for i, grams in enumerate(profiles.values()):
        places[np.searchsorted(known, grams), i] = np.arange(len(grams))
    found = np.searchsorted(known, gram[at])
    found[found == len(known)] = 0
    found[known[found] != gram[at]] = len(known)
    place = places[found]
    away = np.where(place < 0, length, np.abs(place - rank[:, None]))
    n = np.bincount(text[at], minlength=len(texts))
    sums = np.stack([np.bincount(text[at], weights=away[:, i], minlength=len(texts)) for i in range(len(profiles))], axis=1)
    return np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None] / length, np.nan)


def name_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (1 less the mean distance), which replace columns of these names."""
    docs = docs.drop("lang_pred", "score")
    names, languages = docs.columns, pa.array([*profiles, UNKNOWN], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, text_column):
            away = distances(part.column(text_column), profiles, length) if profiles else np.full((part.num_rows, 1), np.nan)
            unknown = np.isnan(away[:, 0])
            best = np.where(unknown, len(profiles), np.argmin(np.where(np.isnan(away), 1, away), axis=1))
            score = np.where(unknown, 0.0, 1 - np.min(np.where(np.isnan(away), 1, away), axis=1))
            yield pa.RecordBatch.from_arrays([*part.columns, languages.take(pa.array(best)), pa.array(score)], [*names, "lang_pred", "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def held_out(id_column: str = "doc_id") -> F.Column:
    """Whether a row is kept from learning, to measure the profiles: one in four, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document of ``documents``, learning from those that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    profiles = language_profiles(docs.where(~held_out()))
    return name_languages(docs.select("doc_id", "text"), profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

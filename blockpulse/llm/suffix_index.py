"""Remove long strings that occur more than once, byte by byte (suffix-array dedup).

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else, in another text or in the same one.  Strings are judged on the input.

Method: a logarithmic family of suffix arrays.

1. Sparse suffixes.  Among every ``SAMPLE`` neighbouring suffixes, the one whose
   first bytes (its head) have the least fingerprint is sampled; equal strings
   sample equal places.  A head is as long as fits into every string, so that few
   heads are equal where the strings around them are not.  A string of ``length`` bytes belongs to the first suffix
   sampled in it, so all strings of a text fall into short runs with one suffix
   each.  The run's reach is the text that its strings cover.
2. Index.  The suffixes of a batch of texts are sorted into an array (a level of
   :class:`SuffixIndex`), with one entry for equal suffixes of equal reach.  A new
   batch is merged with the levels that are not larger, so there are only about
   log2(batches) levels, and a suffix is rewritten as often at most.  Suffixes are
   in the order of their heads' fingerprints: only equal heads have to meet.
3. Long matches.  A reach found twice holds only repeated strings.  A head found
   once excludes all strings that must have sampled it.  That settles all but the
   edges of repeats.
4. Edges.  The strings left are compared one by one by 96 bits of fingerprint.

Every step is an aggregation or a join that Spark can split, so a passage in very
many texts is no hot key.  A text is named by a fingerprint, as equal texts share
their verdict; ids are not used.

Defined results: a null text has no bytes; a text shorter than ``length`` stays as
it is; in repeated rows of such length all bytes go; cuts may fall inside a
character, so the rest is returned as bytes; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockpulse.llm.columns import free_names, join_summary
from blockpulse.llm.words import Powers, mix, prefix_sums, span_hash, text_bytes, text_slices
from blockpulse.session import brief_shuffles, fresh_dir, growing, materialize, table_path

LENGTH = 400
SAMPLE = 64
LEAST_HEAD = 32
#: Parts in which a whole table enters the index.
BATCHES = 2

_BYTES = Powers(0x2545F4914F6CDD1D)
_AGAIN = Powers(0x5851F42D4C957F2D)
_TEXT = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(0xFFFFFFFF00000000)
_SLICE = 1 << 21
_SUFFIX = "head long, reach long, key long"


class Suffixes:
    """Sampled suffixes of some texts, with the strings that belong to each.

    Strings starting at bytes ``begin[i]`` to ``last[i]`` belong to suffix ``i``
    (none if ``last[i] < begin[i]``, near a text's end); ``until[i]`` is the last
    start for which it is the sample.
    """

    def __init__(self, texts: pa.Array, length: int):
        self.length, size = length, length - SAMPLE  # a head's bytes
        self.data, self.at = text_bytes(texts)
        n = len(self.data)
        self.sums = prefix_sums(self.data + np.uint8(1), _BYTES)
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(self.at))
        place, end = np.arange(n), self.at[1:][owner]
        head = np.full(n, ~np.uint64(0))
        whole = np.flatnonzero(place + size <= end)
        head[whole] = span_hash(self.sums, whole, whole + size, _BYTES)
        # The least fingerprint among SAMPLE neighbours; its place rides along in the low bits.
        least, reach = (head & _TOP) | place.astype(np.uint64), 1
        while reach < SAMPLE:
            step = min(reach, SAMPLE - reach)
            least[:-step] = np.minimum(least[:-step], least[step:])
            reach += step
        sample = (least & ~_TOP).astype(np.int64)
        inner = (place + length - 1 <= end) & (np.diff(self.at)[owner] >= length)
        first, final = inner.copy(), inner.copy()
        first[1:] &= (sample[1:] != sample[:-1]) | (owner[1:] != owner[:-1])
        final[:-1] &= first[1:] | ~inner[1:]
        self.begin, self.until = np.flatnonzero(first), np.flatnonzero(final)
        self.text = owner[self.begin]
        self.last = np.minimum(self.until, end[self.begin] - length)
        self.head = head[sample[self.begin]]
        stop = np.minimum(np.maximum(self.last, self.begin) + length, end[self.begin])
        self.reach = span_hash(self.sums, self.begin, stop, _BYTES)

    def among(self, lists: pa.Array) -> np.ndarray:
        """Which suffixes have their reach in the list of their text (null: an empty list)."""
        return held_in(self.text, self.reach, lists)

    def strings(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix and start of every string that belongs to the given suffixes."""
        sizes = np.maximum(self.last[rows] - self.begin[rows] + 1, 0)
        row = np.repeat(rows, sizes)
        return row, self.begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    def possible(self, start: np.ndarray, unique: np.ndarray) -> np.ndarray:
        """Which strings hold no suffix of ``unique`` that an equal string would have sampled too."""
        early = self.begin[unique] - 1
        change = np.zeros(len(self.data) + 1, dtype=np.int32)
        np.add.at(change, np.maximum(early, self.at[self.text[unique]]), 1)
        np.add.at(change, self.until[unique] + 1, -1)
        return np.cumsum(change)[start] == 0


def held_in(text: np.ndarray, values: np.ndarray, lists: pa.Array) -> np.ndarray:
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    if not sizes.any():
        return np.zeros(len(values), dtype=bool)
    held = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    of = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    return np.isin(mix(values + text.astype(np.uint64) * _TEXT), mix(held + of * _TEXT))


def _odd(column: str) -> Column:
    return F.col(column).bitwiseAND(1) == 1


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _sample(length: int):
    """Arrow step: a row for each sampled suffix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", _SLICE):
            found = Suffixes(part.column("text"), length)
            yield pa.RecordBatch.from_arrays([_long(found.head), _long(found.reach), part.column("key").take(pa.array(found.text))], ["head", "reach", "key"])

    return run


class SuffixIndex:
    """Suffix arrays of all batches added so far, as levels of doubling size.

    A level is a stored table ``(head, reach, n, first)`` in order: ``n`` suffixes
    share head and reach, and ``first`` is the least key among their texts.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self._written: list[tuple[DataFrame, str]] = []

    def add(self, suffixes: DataFrame) -> None:
        """Take in a batch of rows ``(head, reach, key)``; levels that are not larger merge with it in one go."""
        size, parts = 1, [suffixes.select("head", "reach", F.lit(1).cast("long").alias("n"), F.col("key").alias("first"))]
        while self.levels and self.levels[-1][0] <= size:
            held, level = self.levels.pop()
            parts.append(level)
            size += held
        merged = self._merge(parts).sortWithinPartitions("head", "reach")
        path = fresh_dir(suffixes.sparkSession, "suffix-level")
        merged.write.parquet(path)
        self.free(parts[1:])  # levels that live on in the new one
        level = suffixes.sparkSession.read.parquet(path)
        self._written.append((level, path))
        self.levels.append((size, level))

    def free(self, levels: list[DataFrame]) -> None:
        """Give back the room of levels that this index wrote and that nothing reads any more."""
        for level, path in self._written:
            if any(level is old for old in levels):
                level.sparkSession.createDataFrame([], level.schema).write.mode("overwrite").parquet(path)

    def entries(self) -> DataFrame:
        """All levels as one."""
        return self.levels[0][1] if len(self.levels) == 1 else self._merge([level for _, level in self.levels])

    @staticmethod
    def _merge(parts: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, parts).groupBy("head", "reach").agg(F.sum("n").alias("n"), F.min("first").alias("first"))

    def matches(self) -> DataFrame:
        """Entries whose head occurs more than once; ``mixed`` if it does so with different reach."""
        entries = self.entries()
        heads = entries.groupBy("head").agg(F.sum("n").alias("total"), (F.count("*") > 1).alias("mixed")).where("total > 1").drop("total")
        return join_summary(entries, heads, ["head"], mark=_odd("head"))


def _edges(length: int):
    """Arrow step: fingerprints of the strings that the index leaves open, and of those they may equal."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", _SLICE):
            found = Suffixes(part.column("text"), length)
            known, open_, asked = (found.among(part.column(c)) for c in ("known", "open", "asked"))
            again = prefix_sums(found.data + np.uint8(1), _AGAIN)
            for some, weight in ((open_, 1), (asked, 2)):
                row, start = found.strings(np.flatnonzero(some))
                fits = found.possible(start, np.flatnonzero(~(known | open_)))
                row, start = row[fits], start[fits]
                yield pa.RecordBatch.from_arrays(
                    [_long(span_hash(found.sums, start, start + length, _BYTES)), pa.array((span_hash(again, start, start + length, _AGAIN) >> np.uint64(32)).astype(np.uint32).view(np.int32)), part.column("key").take(pa.array(found.text[row])), pa.array(np.full(len(row), weight, dtype=np.int8))],
                    ["print", "again", "key", "weight"],
                )

    return run


def _cut(length: int, text: str, known: str, repeated: str, names: list[str]):
    """Arrow step: the bytes that stay, and what was removed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text, _SLICE):
            data, at = text_bytes(part.column(text))
            gone = np.zeros(len(data), dtype=bool)
            if part.column(known).null_count + part.column(repeated).null_count < 2 * part.num_rows:
                found = Suffixes(part.column(text), length)
                change = np.zeros(len(data) + 1, dtype=np.int32)
                sure = np.flatnonzero(found.among(part.column(known)) & (found.last >= found.begin))
                np.add.at(change, found.begin[sure], 1)
                np.add.at(change, found.last[sure] + length, -1)
                asked = part.column(repeated).is_valid().to_numpy(zero_copy_only=False)
                row, start = found.strings(np.flatnonzero(asked[found.text]))
                start = start[held_in(found.text[row], span_hash(found.sums, start, start + length, _BYTES), part.column(repeated))]
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
                gone = np.cumsum(change[:-1]) > 0
            removed = np.concatenate(([0], np.cumsum(gone)))[at]
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edge = at[:-1][at[:-1] < len(data)]  # a removed stretch never runs on into the next text
            opens[edge] = gone[edge]
            spans = np.concatenate(([0], np.cumsum(opens)))[at]
            rest = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer((at - removed).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[~gone]))])
            counts = [pa.array(x.astype(np.int64)) for x in (np.diff(at), np.diff(removed), np.diff(spans))]
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in names], rest.cast(pa.binary()), *counts], [*names, "kept", "n_bytes", "n_removed", "n_spans"])

    return run


def remove_long_repeats(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES, text_column: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` (stretches removed).

    Columns of ``docs`` with these names are replaced; all others stay.
    ``length`` must be at least ``SAMPLE + LEAST_HEAD``.
    """
    if length < SAMPLE + LEAST_HEAD:
        raise ValueError(f"length must be at least {SAMPLE + LEAST_HEAD}")
    spark = docs.sparkSession
    added = [T.StructField("kept", T.BinaryType()), *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]]
    docs = docs.drop(*[f.name for f in added if f.name != text_column])
    texts = docs.select(F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text")).where(F.octet_length("text") >= length)

    with brief_shuffles(spark):
        index = SuffixIndex()
        for batch in range(batches):
            index.add(texts.where(F.pmod("key", F.lit(batches)) == batch).mapInArrow(_sample(length), _SUFFIX))
        matches = materialize(spark, index.matches(), "suffix-matches")
        index.free([level for _, level in index.levels])

        several, own = F.col("n") > 1, F.col("key") == F.col("first")
        found = join_summary(texts.mapInArrow(_sample(length), _SUFFIX), matches, ["head", "reach"], mark=_odd("head")).groupBy("key").agg(
            F.collect_set(F.when(several, F.col("reach"))).alias("known"),
            F.collect_set(F.when(~several, F.col("reach"))).alias("open"),
            F.collect_set(F.when(several & F.col("mixed") & own, F.col("reach"))).alias("asked"),
        )
        found = materialize(spark, found, "suffix-verdicts")

        unsettled = found.where((F.size("open") > 0) | (F.size("asked") > 0))
        once = texts.join(unsettled, "key").dropDuplicates(["key"])  # a text speaks for its copies
        edges = materialize(spark, once.mapInArrow(_edges(length), "print long, again int, key long, weight byte"), "repeat-edges")
        twice = edges.groupBy("print", "again").agg(F.sum("weight").alias("n")).where("n > 1").drop("n")
        repeated = join_summary(edges.where("weight = 1"), twice, ["print", "again"], mark=_odd("print")).groupBy("key").agg(F.collect_set("print").alias("repeated"))
        verdicts = materialize(spark, found.select("key", "known").join(repeated, "key", "left"), "repeat-verdicts")

    key, known, again = free_names(docs, "key", "known", "repeated")
    joined = docs.withColumn(key, F.xxhash64(text_column)).join(growing(verdicts.toDF(key, known, again)), key, "left")
    names = [c for c in docs.columns if c != "kept"]
    schema = T.StructType([*[docs.schema[c] for c in names], *added])
    return joined.mapInArrow(_cut(length, text_column, known, again, names), schema)


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its bytes, how many lie in a repeated string of 400 bytes, and a digest of the rest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_long_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

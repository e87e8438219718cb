"""Score texts by cross-entropy difference between two language models.

A target model is trained on texts of the wanted kind, a background model on
the corpus itself; both are bigram models, smoothed alike.  A text's score is
the mean over its words of the target model's loss less the background model's:
the lower, the more it reads like the target.

All words and word pairs of both sides count, however rare.  Their counts are
never gathered in one place:

1. Texts are dealt into chunks of bounded size.  Each chunk lists its distinct
   words and pairs with their counts, cut into buckets by key.
2. Each bucket adds up its keys over all chunks and answers every chunk with
   the totals of the keys that it listed.  A chunk lists a key once, so a
   frequent one is no more work than a rare one.
3. Each chunk scores its texts with the answers.

A word's probability after another is its share of what follows there, drawn
towards its share of the whole side, and that towards its share of both sides.
When the scored texts are the background themselves, each is judged by the
counts of all others: a text would otherwise seem likely for holding itself.

Defined results: a text without words (null too) has null losses and score;
repeated rows count each; if either side has no words, every score is null; an
empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockpulse.llm.columns import free_names
from blockpulse.llm.words import distinct, mix, split_words, text_slices
from blockpulse.session import table_path

#: Weight of a word's share of its whole side, in words, against what was seen after the word before.
PAIR_PRIOR = 20
#: Weight of a word's share of both sides against its share of one.
BOTH_SHARE = 0.1

#: Bytes of text whose words a task handles at once, and whose keys a bucket holds.
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20

_LISTED = "bucket long, chunk long, side int, keys binary, n binary"


@dataclass
class Read:
    """The words of some texts: keys of each word and of it with the one before (if ``follows``), and its text's index."""

    word: np.ndarray
    pair: np.ndarray
    follows: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch], column: str) -> Read:
        ids, texts, rows = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], 0
        for part in text_slices(batches, column):
            words = split_words(part.column(column))
            ids.append(words.ids)
            texts.append(words.text + np.int64(rows))
            rows += part.num_rows
        word, text = np.concatenate(ids), np.concatenate(texts)
        pair, follows = np.zeros_like(word), np.zeros(len(word), dtype=bool)
        pair[1:] = mix(word[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[1:])
        follows[1:] = text[1:] == text[:-1]
        return cls(word | np.uint64(1), pair & ~np.uint64(1), follows, text)  # words are odd, pairs even

    @property
    def keys(self) -> np.ndarray:
        return np.concatenate((self.word, self.pair[self.follows]))


def _pack(counts: np.ndarray) -> bytes:
    """Counts with their bytes of equal rank together, which compresses well."""
    return np.ascontiguousarray(counts, dtype=np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate((np.ones(min(len(values), 1), dtype=bool), values[1:] != values[:-1])))


def _list(read: Read, buckets: int, chunk: int | None, side: int) -> pa.RecordBatch:
    """The distinct keys and their counts, a row for each bucket."""
    keys = np.sort(read.keys)
    first = _runs(keys)
    keys, n = keys[first], np.diff(np.append(first, len(keys)))
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    first = _runs(bucket)
    spans = list(zip(first, [*first[1:], len(keys)]))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[first]), pa.array([chunk] * len(first), pa.int64()), pa.array([side] * len(first), pa.int32()), pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([_pack(n[a:b]) for a, b in spans], pa.binary())],
        ["bucket", "chunk", "side", "keys", "n"],
    )


def _list_side(buckets: int, side: int):
    """Arrow step: the keys of texts that are only counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in text_slices(batches, "text"):
            held.append(part)
            size += part.nbytes
            if size >= CHUNK_BYTES:
                yield _list(Read.of(held, "text"), buckets, None, side)
                held, size = [], 0
        if held:
            yield _list(Read.of(held, "text"), buckets, None, side)

    return run


def _answer(listed: pa.Table) -> pa.Table:
    """Counts on both sides of the keys that each chunk listed in this bucket."""
    keys = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in listed.column("keys")]
    sizes = [len(k) for k in keys]
    side = np.repeat(listed.column("side").to_numpy(), sizes)
    n = np.concatenate([_unpack(x.as_buffer()) for x in listed.column("n")])
    joined = np.concatenate(keys)
    order = np.argsort(joined, kind="stable")
    first = _runs(joined[order])
    lengths = np.diff(np.append(first, len(order)))
    totals = []
    for k in (0, 1):
        total = np.empty(len(order), dtype=np.int64)
        total[order] = np.repeat(np.add.reduceat(np.where(side == k, n, 0)[order], first), lengths)
        totals.append(total)
    ends = np.cumsum(sizes)
    asked = [(c, a, b) for c, a, b in zip(listed.column("chunk").to_pylist(), ends - sizes, ends) if c is not None]
    return pa.table({
        "chunk": pa.array([c for c, _, _ in asked], pa.int64()),
        "bucket": pa.array([listed.column("bucket")[0].as_py()] * len(asked), pa.int64()),
        **{name: pa.array([_pack(total[a:b]) for _, a, b in asked], pa.binary()) for name, total in zip("tb", totals)},
    })


def _size(texts: DataFrame) -> tuple[int, int]:
    """Words and bytes of a column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array([len(words)]), pa.array([len(words.data)])], ["words", "bytes"])

    return tuple(x or 0 for x in texts.mapInArrow(run, "words long, bytes long").agg(F.sum("words"), F.sum("bytes")).first())


@dataclass
class ModelPair:
    """The texts that both models count, the words of each side, and the bytes of each."""

    target: DataFrame
    background: DataFrame
    words: tuple[int, int]
    bytes: tuple[int, int]

    @classmethod
    def train(cls, target: DataFrame, background: DataFrame) -> ModelPair | None:
        """Models of two tables with a column ``text``; None if either has no words."""
        words, size = zip(*(_size(side.select("text")) for side in (target, background)))
        return cls(target, background, words, size) if all(words) else None


def _losses(read: Read, rows: int, counts: np.ndarray, words: tuple[int, int], own: bool) -> np.ndarray:
    """Mean loss of each text under both models; ``counts`` has both sides' totals of the distinct keys, in order."""
    keys = distinct(read.keys)
    if len(keys) != len(counts):
        raise ValueError("the texts changed while they were scored")
    of_text = np.bincount(read.text, minlength=rows)
    total = np.tile(np.array(words, dtype=np.float64), (len(read.text), 1))
    if own:
        total[:, 1] -= of_text[read.text]

    def seen(wanted: np.ndarray, text: np.ndarray) -> np.ndarray:
        at = np.searchsorted(keys, wanted)
        found = counts[at].astype(np.float64)
        if own:
            _, which, n = np.unique(text * len(keys) + at, return_inverse=True, return_counts=True)
            found[:, 1] -= n[which]
        return found

    word = seen(read.word, read.text)
    both = np.maximum(word.sum(axis=1), 1) / np.maximum(total.sum(axis=1), 1)  # a word of this text alone counts as seen once
    chance = (1 - BOTH_SHARE) * word / np.maximum(total, 1) + BOTH_SHARE * both[:, None]
    at = np.flatnonzero(read.follows)
    chance[at] = (seen(read.pair[at], read.text[at]) + PAIR_PRIOR * chance[at]) / (word[at - 1] + PAIR_PRIOR)
    sums = np.stack([np.bincount(read.text, weights=-np.log(chance[:, k]), minlength=rows) for k in (0, 1)], axis=1)
    return sums / np.maximum(of_text, 1)[:, None]


def score_domain(docs: DataFrame, models: ModelPair | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``target_loss``, ``background_loss`` and ``loss_difference``, which replace columns of these names.

    If ``docs`` is the very table that the background model was trained on, no text is judged by its own counts.
    """
    own = models is not None and docs is models.background and text_column == "text"
    added = ["target_loss", "background_loss", "loss_difference"]
    docs = docs.drop("n_words", *added)
    names = docs.columns
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in added]])

    def scored(columns: list, counts: np.ndarray, losses: np.ndarray | None) -> list:
        losses, none = (np.zeros((len(counts), 2)), True) if losses is None else (losses, False)
        values = [pa.array(x, pa.float64(), mask=(counts == 0) | none) for x in (losses[:, 0], losses[:, 1], losses[:, 0] - losses[:, 1])]
        return [*columns, pa.array(counts.astype(np.int64)), *values]

    if models is None:

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, text_column):
                yield pa.RecordBatch.from_arrays(scored(part.columns, split_words(part.column(text_column)).counts, None), schema.names)

        return docs.mapInArrow(count, schema)

    words = models.words
    size = models.bytes[1] if own else _size(docs.select(F.col(text_column).alias("text")))[1]
    buckets = 1 + (sum(models.bytes) + (0 if own else size)) // BUCKET_BYTES
    chunk = free_names(docs, "chunk")[0]
    # A row's chunk depends on its values alone, so both readings of the texts agree.
    plain = [f.name for f in docs.schema if isinstance(f.dataType, T.AtomicType)]
    dealt = docs.withColumn(chunk, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in plain]), F.lit(1 + size // CHUNK_BYTES)))

    def ask(texts: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_list(Read.of(texts.to_batches(), text_column), buckets, texts.column(chunk)[0].as_py(), 1 if own else 2)])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        read = Read.of(texts.to_batches(), text_column)
        answers = answers.sort_by("bucket")
        counts = np.stack([np.concatenate([np.zeros(0, dtype=np.int64), *[_unpack(x.as_buffer()) for x in answers.column(c)]]) for c in "tb"], axis=1)
        losses = _losses(read, texts.num_rows, counts, words, own)
        return pa.table(scored([texts.column(c) for c in names], np.bincount(read.text, minlength=texts.num_rows), losses), schema.names)

    listed = dealt.groupBy(chunk).applyInArrow(ask, _LISTED)
    for side, texts in enumerate((models.target,) if own else (models.target, models.background)):
        listed = listed.union(texts.select("text").mapInArrow(_list_side(buckets, side), _LISTED))
    answers = listed.groupBy("bucket").applyInArrow(_answer, "chunk long, bucket long, t binary, b binary")
    return dealt.groupBy(chunk).cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)


def conversation_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document of ``documents`` reads like the texts of ``conversations`` rather than like the corpus."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    turns = spark.read.parquet(table_path(tables_dir, "conversations")).select("text")
    return score_domain(docs, ModelPair.train(turns, docs)).drop("text")

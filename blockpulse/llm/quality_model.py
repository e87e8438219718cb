"""Score text quality with a factorisation machine.

A text's inputs are its distinct words, hashed; statistics of its structure
(such as the shares of symbols, capitals and repeated words), each as one of a
row of steps; and its length.  The model has a weight for every input and a
short vector for each, whose products weigh all pairs:

    score = bias + sum(w x) + 1/2 * sum((sum(v x))**2 - sum((v x)**2))

The last term is the sum over all pairs, found in time linear in the inputs.

The model is fitted on a bounded sample of labelled texts (``MOST_EXAMPLES``,
picked by a hash of the id, so reruns agree); scoring runs over all texts.

Defined results: null and empty texts have no words and are scored by their
structure alone; rows without a label or id are not learned from; repeated rows
get equal scores; without any labels every score is the prior 0.5; an empty
table gives an empty table.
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
from blockpulse.llm.words import distinct, split_words, text_slices
from blockpulse.session import table_path

HASH_BITS = 16
FACTORS = 8
#: Bound of the sample that the model is fitted on.
MOST_EXAMPLES = 10_000
EPOCHS = 4
BATCH = 64
#: Small samples are gone over more often, up to this many steps.
LEAST_STEPS = 400
#: From this score on a text counts as good.
GOOD = 0.3

_STEPS = 20
_STATISTICS = 9
INPUTS = (1 << HASH_BITS) + _STATISTICS * (_STEPS + 1)


def inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input numbers and values of all texts, and where each text's begin."""
    words, n = split_words(texts), len(texts)
    text, data, counts = words.text, words.data, np.maximum(words.counts, 1)
    size = np.maximum(words.end - words.begin, 1)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, weights=values, minlength=n)

    def per_byte(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return per_text(sums[words.end] - sums[words.begin])

    key = distinct(text.astype(np.int64) << HASH_BITS | (words.ids >> np.uint64(64 - HASH_BITS)).astype(np.int64))
    owner, number = key >> HASH_BITS, key & ((1 << HASH_BITS) - 1)
    kinds = np.bincount(owner, minlength=n)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words.ids[1:] == words.ids[:-1]) & (text[1:] == text[:-1])
    chars = np.maximum(per_text(size), 1)
    last = data[words.end - 1] if len(words) else data
    statistics = np.stack(
        [
            per_byte((data >= 0x41) & (data <= 0x5A)) / chars,
            per_byte((data > 0x20) & (data < 0x30) & (data != 0x2C) & (data != 0x2E) | (data == 0x7C) | (data == 0x3C) | (data == 0x3E)) / chars,
            per_byte((data >= 0x30) & (data <= 0x39)) / chars,
            per_text(again) / counts,
            kinds / counts,
            per_text(size <= 3) / counts,
            per_text((last == 0x2E) | (last == 0x2C)) * 2 / counts,
            chars / counts / _STEPS,
            np.log2(words.counts + 1) / _STEPS,
        ],
        axis=1,
    )
    step = np.clip(statistics * _STEPS, 0, _STEPS).astype(np.int64)
    step += (1 << HASH_BITS) + np.arange(_STATISTICS) * (_STEPS + 1)
    # Words share one unit of length, so that long texts do not outweigh their structure.
    value = np.concatenate((1 / np.sqrt(kinds[owner]), np.full(n * _STATISTICS, 1 / np.sqrt(_STATISTICS))))
    owner = np.concatenate((owner, np.repeat(np.arange(n), _STATISTICS)))
    order = np.argsort(owner, kind="stable")
    first = np.concatenate(([0], np.cumsum(kinds + _STATISTICS)))
    return np.concatenate((number, step.ravel()))[order], value[order].astype(np.float32), first


@dataclass
class FactorisationMachine:
    """Bias, weights (first column) and pair vectors (the others) of all inputs."""

    bias: float
    table: np.ndarray

    def parts(self, number: np.ndarray, value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores before the logistic function, the inputs' scaled rows, and their sums per text."""
        rows = self.table[number] * value[:, None]
        sums = np.add.reduceat(rows, first[:-1], axis=0)
        squares = np.add.reduceat(np.einsum("ij,ij->i", rows[:, 1:], rows[:, 1:]), first[:-1])
        pairs = (np.einsum("ij,ij->i", sums[:, 1:], sums[:, 1:]) - squares) / 2
        return self.bias + sums[:, 0] + pairs, rows, sums

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text to be good."""
        if not len(texts):
            return np.zeros(0)
        return 1 / (1 + np.exp(-self.parts(*inputs(texts))[0].astype(np.float64)))

    @classmethod
    def fit(cls, number: np.ndarray, value: np.ndarray, first: np.ndarray, label: np.ndarray, rate: float = 0.1, seed: int = 1) -> FactorisationMachine:
        """Fit by stochastic gradient descent with a step size of its own for each input."""
        draw = np.random.default_rng(seed)
        table = np.zeros((INPUTS, FACTORS + 1), dtype=np.float32)
        table[:, 1:] = draw.normal(0, 0.05, (INPUTS, FACTORS))
        model, seen = cls(0.0, table), np.full(table.shape, 1e-3, dtype=np.float32)
        if not len(label):
            return cls(0.0, np.zeros_like(table))
        share = np.clip(label.mean(), 0.01, 0.99)
        model.bias = float(np.log(share / (1 - share)))
        for _ in range(max(EPOCHS, LEAST_STEPS * BATCH // max(len(label), BATCH))):
            order = draw.permutation(len(label))
            for low in range(0, len(order), BATCH):
                texts = order[low : low + BATCH]
                sizes = first[texts + 1] - first[texts]
                starts = np.concatenate(([0], np.cumsum(sizes)))
                at = np.arange(starts[-1]) - np.repeat(starts[:-1] - first[texts], sizes)
                of, x = number[at], value[at][:, None]
                raw, rows, sums = model.parts(of, value[at], starts)
                error = (1 / (1 + np.exp(-raw)) - label[texts]).astype(np.float32)
                slope = np.repeat(sums, sizes, axis=0) - rows  # of a pair vector: the other inputs' sum
                slope[:, 0] = 1
                slope *= x * np.repeat(error, sizes)[:, None]
                by_input = np.argsort(of, kind="stable")
                of = of[by_input]
                starts = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1])))
                step = np.add.reduceat(slope[by_input], starts, axis=0) / len(texts) ** 0.5 + 1e-4 * table[of[starts]]
                seen[of[starts]] += step**2
                table[of[starts]] -= rate * step / np.sqrt(seen[of[starts]])
                model.bias -= rate * float(error.mean())
        return model


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow step: labels and inputs of labelled texts."""
    for part in text_slices(batches, "text"):
        number, value, first = inputs(part.column("text"))
        offsets = pa.array(first.astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (number.astype(np.int32), value)]
        yield pa.RecordBatch.from_arrays([part.column("order"), part.column("label"), *lists], ["order", "label", "number", "value"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", most: int = MOST_EXAMPLES) -> FactorisationMachine:
    """Fit the model on at most ``most`` rows of ``labels`` (id, 0 or 1) and their texts."""
    order = F.xxhash64(F.col(id_column).cast("long"))
    picked = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"), order.alias("order"))
    picked = picked.dropDuplicates(["id"]).orderBy("order", "id").limit(most)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.join(F.broadcast(picked), "id").select("order", "label", "text")  # at most ``most`` short rows
    table = found.mapInArrow(_examples, "order long, label double, number array<int>, value array<float>").toArrow()
    table = table.sort_by("order").combine_chunks()
    sizes = table.column("number").combine_chunks().value_lengths().to_numpy() if table.num_rows else np.zeros(0, dtype=np.int64)
    number, value = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("number", "value"))
    model = FactorisationMachine.fit(number, value, np.concatenate(([0], np.cumsum(sizes))).astype(np.int64), table.column("label").to_numpy())
    del table, number, value, sizes
    pa.default_memory_pool().release_unused()  # the examples are not needed again, and the driver's memory may be short
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with each text's score from 0 to 1 in ``score_column``, which replaces any column of that name."""
    docs = docs.drop(score_column)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_column, 1 << 18):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(part.column(text_column)))], [*names, score_column])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score_column, T.DoubleType())]))


def keep_good(docs: DataFrame, model: FactorisationMachine, text_column: str = "text", least: float = GOOD) -> DataFrame:
    """``docs`` without the texts that the model scores below ``least``."""
    score = free_names(docs, "score")[0]
    return score_quality(docs, model, text_column, score).where(F.col(score) >= least).drop(score)


def held_out(id_column: str = "doc_id") -> F.Column:
    """Whether a row is kept from learning, to measure the model: one in five, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents``, learning from those rows of ``labels`` that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))

"""Find documents that hold benchmark items, word for word or paraphrased.

Method: latent semantic retrieval.

1. The benchmark is taken in blocks of bounded size; the steps below run once
   for each.  The block's words are the terms; their document frequencies are
   counted over all passages of all documents.
2. A randomised singular value decomposition of the passage-by-term TF-IDF
   matrix gives the latent space.  Each task adds its passages to a sketch of
   (terms x dimensions) numbers; the sum of the sketches is all that the
   decomposition needs (its Nystroem form), so one pass over the text is enough.
3. Overlapping windows of every document are compared with windows of the
   items by cosine in the latent space.  Only windows with enough of one item's
   rarer words around them are projected: no other can pass step 4.
4. For each candidate, the longest common subsequence of the item and the text
   around the window must hold most of the item's words, and most of the words
   of its answer (its last sentence).  It is only computed where the two share
   that many words at all.

Words are compared without case and punctuation.  Items of fewer than
``LEAST_WORDS`` words say too little for paraphrases; they are found by their
exact sequence of words.

Defined results: null and empty texts hold nothing; an item without words is
never found; a repeated item or document is reported with its own rows once;
empty tables give no rows.  Ids of documents must be whole numbers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockpulse.llm.columns import free_names, whole_id
from blockpulse.llm.words import Powers, Words, distinct, prefix_sums, span_hash, split_words, text_slices
from blockpulse.session import table_path

#: Words of benchmark text handled at once; bounds the term table and the sketch.
BLOCK_WORDS = 40_000
LEAST_WORDS = 8
PASSAGE = 32
WINDOW = 16
STRIDE = 4
DIMENSIONS = 64
#: Least cosine of a candidate.
COSINE = 0.5
#: Least shares of the item's and the answer's words in the common subsequence.
ITEM_SHARE = 0.6
ANSWER_SHARE = 0.5

_SEQUENCE = Powers(0x2545F4914F6CDD1D)
_PLAIN = np.array([ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 0x20 for c in range(128)] + list(range(128, 256)), dtype=np.uint8)


def plain_words(texts: pa.Array) -> Words:
    """Words without case and ASCII punctuation."""
    return split_words(pc.utf8_lower(texts), _PLAIN)


@dataclass
class Items:
    """A block of benchmark items: their words as term numbers, and where each answer begins.

    ``short`` holds ids and sequence fingerprints of the items under ``LEAST_WORDS``
    words, by their number of words.
    """

    ids: list
    words: list[np.ndarray]
    answers: list[int]
    terms: np.ndarray
    short: dict[int, list[tuple[int, np.uint64]]]

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        plain = plain_words(pa.array([text for _, text in rows], pa.string()))
        prints = span_hash(prefix_sums(plain.ids, _SEQUENCE), plain.first[:-1], plain.first[1:], _SEQUENCE)
        short = defaultdict(list)
        for (item, _), n, found in zip(rows, plain.counts.tolist(), prints):
            if 0 < n < LEAST_WORDS:
                short[n].append((item, found))
        rows = [row for row, n in zip(rows, plain.counts.tolist()) if n >= LEAST_WORDS]
        plain = plain_words(pa.array([text for _, text in rows], pa.string()))
        terms = np.unique(plain.ids)
        numbers = np.searchsorted(terms, plain.ids)
        tails = plain_words(pa.array([re.split(r"(?<=[.!?:])\s+", text.strip())[-1] for _, text in rows], pa.string())).counts
        words = [numbers[a:b] for a, b in zip(plain.first, plain.first[1:])]
        # An item of one sentence has its last quarter for an answer.
        answers = [len(w) - (int(t) if 0 < t < len(w) else -(-len(w) // 4)) for w, t in zip(words, tails)]
        return cls([i for i, _ in rows], words, answers, terms, dict(short))


def item_blocks(benchmark: DataFrame, id_column: str, text_column: str, least_words: int = 1) -> Iterator[Items]:
    """The benchmark's items in blocks of about ``BLOCK_WORDS`` words; only one block is held at a time."""
    rows, size = [], 0
    for item, text in benchmark.select(id_column, text_column).where(F.col(text_column).isNotNull()).distinct().toLocalIterator():
        n = int(plain_words(pa.array([text])).counts[0])
        if n < least_words:
            continue
        rows.append((item, text))
        size += n
        if size >= BLOCK_WORDS:
            yield Items.of(rows)
            rows, size = [], 0
    if rows:
        yield Items.of(rows)


class Terms:
    """Looks up term numbers of words; words that are no term get ``len(terms)``."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.append(terms, np.uint64(0))
        slots = (terms >> np.uint64(48)).astype(np.int64)
        self.first = np.full(1 << 16, len(terms), dtype=np.int32)
        self.first[slots[::-1]] = np.arange(len(terms), dtype=np.int32)[::-1]
        self.most = int(np.bincount(slots).max()) if len(terms) else 0

    def numbers(self, ids: np.ndarray) -> np.ndarray:
        # Terms are sorted, so those that share a slot follow each other.
        last = len(self.terms) - 1
        start = self.first[(ids >> np.uint64(48)).astype(np.int64)]
        out = np.where(self.terms[start] == ids, start, last)
        for step in range(1, self.most):
            left = np.flatnonzero((out == last) & (start < last))
            other = np.minimum(start[left] + step, last)
            same = self.terms[other] == ids[left]
            out[left[same]] = other[same]
        return out


def _passages(words: Words) -> np.ndarray:
    """Number of each word's passage within the slice."""
    place = np.arange(len(words)) - words.first[words.text]
    return np.cumsum(place % PASSAGE == 0) - 1


def _count(terms: np.ndarray):
    """Arrow step: passages that hold each term, and under -1 the number of passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, n = Terms(terms), len(terms)
        held, passages = np.zeros(n, dtype=np.int64), 0
        for part in text_slices(batches, "text"):
            words = plain_words(part.column("text"))
            if len(words):
                passage, number = _passages(words), table.numbers(words.ids)
                passages += int(passage[-1]) + 1
                known = number < n
                held += np.bincount(distinct(passage[known] * n + number[known]) % n, minlength=n)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(held[some], passages))], ["term", "passages"])

    return run


def _start(n: int, dimensions: int) -> np.ndarray:
    """The sketch's random orthonormal start; the same in every task."""
    return np.linalg.qr(np.random.default_rng(n).standard_normal((n, dimensions)))[0].astype(np.float32)


def _sketch(terms: np.ndarray, idf: np.ndarray, dimensions: int, chunk: int):
    """Arrow step: the task's share of (TF-IDF' x TF-IDF x start), in chunks of terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, n = Terms(terms), len(terms)
        weighted = _start(n, dimensions) * idf[:, None]
        total = np.zeros((n, dimensions), dtype=np.float64)
        for part in text_slices(batches, "text", 1 << 17):  # so that the projected words stay in the CPU's cache
            words = plain_words(part.column("text"))
            number = table.numbers(words.ids)
            known = np.flatnonzero(number < n)
            if not len(known):
                continue
            number, passage = number[known], _passages(words)[known]
            begins = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
            sizes = np.diff(np.append(begins, len(number)))
            projected = weighted[number[begins]]
            for step in range(1, int(sizes.max())):  # the step-th term of each passage; faster than sums over uneven runs
                longer = np.flatnonzero(sizes > step)
                projected[longer] += weighted[number[begins[longer] + step]]
            of = np.repeat(np.arange(len(begins)), sizes)
            order = np.argsort(number, kind="stable")
            number = number[order]
            begins = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))
            total[number[begins]] += np.add.reduceat(projected[of[order]], begins, axis=0)
        total = (total * idf[:, None]).astype(np.float32)
        for low in range(0, n, chunk):
            yield pa.RecordBatch.from_arrays([pa.array([low]), pa.array([total[low : low + chunk].tobytes()], pa.binary())], ["low", "sums"])

    return run


def _add(table: pa.Table) -> pa.Table:
    """Sum of one chunk's shares."""
    total = sum(np.frombuffer(x.as_buffer(), dtype=np.float32).astype(np.float64) for x in table.column("sums"))
    return pa.table({"low": table.column("low")[:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def latent_space(texts: DataFrame, terms: np.ndarray, dimensions: int = DIMENSIONS) -> tuple[np.ndarray, np.ndarray]:
    """Term vectors of the latent space (whitened, times IDF), and the terms' IDF."""
    n, dimensions = len(terms), min(dimensions, len(terms))
    counted = texts.mapInArrow(_count(terms), "term long, passages long").groupBy("term").agg(F.sum("passages")).collect()
    held = dict(map(tuple, counted))
    passages = held.pop(-1, 0)
    idf = np.log((passages + 1) / (np.array([held.get(i, 0) for i in range(n)]) + 1)).astype(np.float32) + np.float32(1e-3)
    chunk = -(-n // 64)
    parts = texts.mapInArrow(_sketch(terms, idf, dimensions, chunk), "low long, sums binary").groupBy("low").applyInArrow(_add, "low long, sums binary").collect()
    sketch = np.zeros((n, dimensions))
    for low, sums in parts:
        rows = np.frombuffer(sums, dtype=np.float32).reshape(-1, dimensions)
        sketch[low : low + len(rows)] = rows
    start = _start(n, dimensions).astype(np.float64)
    shift = 1e-6 * np.linalg.norm(sketch) + 1e-9  # keeps the small matrix invertible
    sketch += shift * start
    small = start.T @ sketch
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    values = np.maximum(values, shift)
    left, scale, _ = np.linalg.svd(sketch @ (vectors / np.sqrt(values)), full_matrices=False)
    spread = np.sqrt(np.maximum(scale**2 - shift, 0) + 0.1 * scale[-1] ** 2)
    return (left / spread * idf[:, None]).astype(np.float32), idf


def common_words(region: list[int], item: list[int]) -> int:
    """Length of the longest common subsequence, with the item's positions as bits of one number."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in region:
        hit = row & places.get(word, 0)
        if hit:
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def shared_words(number: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """How many words each region ``number[low:high]`` shares with the item, repeats counted; no common subsequence is longer.

    ``slots`` has a -1 for each term and is left as it was.
    """
    terms, needed = np.unique(item, return_counts=True)
    slots[terms] = np.arange(len(terms))
    sizes = high - low
    region = np.repeat(np.arange(len(low)), sizes)
    slot = slots[number[np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(len(region))]]
    slots[terms] = -1
    known = slot >= 0
    held = np.bincount(region[known] * len(terms) + slot[known], minlength=len(low) * len(terms)).reshape(-1, len(terms))
    return np.minimum(held, needed).sum(axis=1)


def _exact(words: Words, short: dict[int, list[tuple[int, np.uint64]]]) -> Iterator[tuple[int, int]]:
    """Text and item for every short item that a text holds word for word."""
    sums = prefix_sums(words.ids, _SEQUENCE)
    for size, items in short.items():
        begin = np.arange(len(words) - size + 1)
        begin = begin[words.text[begin] == words.text[begin + size - 1]] if len(begin) else begin
        prints = span_hash(sums, begin, begin + size, _SEQUENCE)
        order = np.argsort(prints, kind="stable")
        for item, wanted in items:
            low, high = (np.searchsorted(prints[order], wanted, side=side) for side in ("left", "right"))
            yield from ((text, item) for text in np.unique(words.text[begin[order[low:high]]]).tolist())


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class Surroundings:
    """Tells which windows have enough of one item's words around them for :func:`common_words`.

    If at least ``m`` of an item's ``n`` words must be found, at most ``n - m`` can
    be missing, so of any ``n - m + k`` of them at least ``k`` are there.  That is
    asked of the rarest ones, which few other texts hold.
    """

    def __init__(self, items: Items, idf: np.ndarray):
        self.sizes = np.array([len(w) for w in items.words])
        must = np.ceil(self.sizes * ITEM_SHARE - 1e-9).astype(np.int64)
        self.least = (must + 1) // 2
        rare = [np.unique(w[np.argsort(-idf[w], kind="stable")[: len(w) - m + k]]) for w, m, k in zip(items.words, must, self.least)]
        term, item = np.concatenate(rare), np.repeat(np.arange(len(rare)), [len(r) for r in rare])
        self.item = item[np.argsort(term, kind="stable")].astype(np.uint16 if len(rare) < 1 << 16 else np.int64)  # 16 bits sort fastest
        self.held = np.bincount(term, minlength=len(idf) + 1)
        self.first = np.cumsum(self.held) - self.held

    def enough(self, number: np.ndarray) -> np.ndarray:
        """For each word, whether a window that begins there can belong to an item."""
        held = self.held[number]
        place = np.repeat(np.arange(len(number)), held)
        item = self.item[np.arange(len(place)) + np.repeat(self.first[number] - np.cumsum(held) + held, held)]
        order = np.argsort(item, kind="stable")
        item, place = item[order].astype(np.int64), place[order]
        last = np.arange(len(item)) + self.least[item] - 1
        some = np.flatnonzero(last < len(item))
        some = some[item[last[some]] == item[some]]
        size = self.sizes[item[some]]
        low, high = np.maximum(place[last[some]] - WINDOW - size + 1, 0), np.minimum(place[some] + size + 1, len(number))
        fits = low < high
        changes = np.bincount(low[fits], minlength=len(number) + 1) - np.bincount(high[fits], minlength=len(number) + 1)
        return np.cumsum(changes)[:-1] > 0


def _rows(part: pa.RecordBatch, found: list[tuple[int, int, float, float]]) -> pa.RecordBatch:
    """Result rows from the text's place in the slice, the item's id and the shares found."""
    text, item, share, told = zip(*found) if found else ((), (), (), ())
    return pa.RecordBatch.from_arrays([part.column("id").take(pa.array(text, pa.int64())), pa.array(item, pa.int64()), pa.array(share, pa.float64()), pa.array(told, pa.float64())], ["id", "item_id", "item_share", "answer_share"])


def _search(items: Items, space: np.ndarray, idf: np.ndarray):
    """Arrow step: a row for each document and item that it holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not items.words:
            for part in text_slices(batches, "text"):
                exact = list(_exact(plain_words(part.column("text")), items.short))
                yield _rows(part, [(t, i, 1.0, 1.0) for t, i in exact])
            return
        table, n = Terms(items.terms), len(items.terms)
        vectors, around = np.vstack((space, np.zeros((1, space.shape[1]), np.float32))), Surroundings(items, idf)
        slots = np.full(n + 1, -1, dtype=np.int64)
        asked = [(i, w[a : a + WINDOW]) for i, w in enumerate(items.words) for a in range(0, max(1, len(w) - WINDOW + 1), 2)]
        owner = np.array([i for i, _ in asked])
        items_size = np.array([len(w) for w in items.words])
        queries = _unit(np.array([vectors[w].sum(axis=0) for _, w in asked])).T
        for part in text_slices(batches, "text"):
            words = plain_words(part.column("text"))
            number = table.numbers(words.ids)
            place = np.arange(len(words)) - words.first[words.text]
            start = np.flatnonzero(place % STRIDE == 0)
            end = np.minimum(start + WINDOW, words.first[words.text[start] + 1])
            near = around.enough(number)[start]
            start, end = start[near], end[near]
            rows = []
            for low in range(0, len(start), 2048):
                a, b = start[low : low + 2048], end[low : low + 2048]
                sums = np.zeros((len(a), vectors.shape[1]), dtype=np.float32)
                for step in range(WINDOW):
                    sums += vectors[np.where(a + step < b, number[np.minimum(a + step, len(number) - 1)], n)]
                close = _unit(sums) @ queries
                window, query = np.divmod(np.flatnonzero(close >= COSINE), close.shape[1])
                rows.append(np.stack((words.text[a[window]], owner[query], a[window]), axis=1))
            rows = np.unique(np.concatenate(rows), axis=0) if rows else np.zeros((0, 3), dtype=np.int64)
            reach = items_size[rows[:, 1]]
            low = np.maximum(words.first[rows[:, 0]], rows[:, 2] - reach)
            high = np.minimum(words.first[rows[:, 0] + 1], rows[:, 2] + WINDOW + reach)
            found: dict[tuple[int, int], tuple[float, float]] = {}
            order = np.argsort(rows[:, 1], kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(rows[order, 1])) + 1):
                if not len(some):
                    continue
                i = int(rows[some[0], 1])
                item = items.words[i].tolist()
                enough = shared_words(number, low[some], high[some], items.words[i], slots) / len(item) >= ITEM_SHARE
                for at in some[enough].tolist():
                    text = int(rows[at, 0])
                    if (text, i) in found:
                        continue
                    region = number[low[at] : high[at]].tolist()
                    share = common_words(region, item) / len(item)
                    if share >= ITEM_SHARE:
                        answer = item[items.answers[i] :]
                        told = common_words(region, answer) / len(answer)
                        if told >= ANSWER_SHARE:
                            found[text, i] = share, told
            exact = [(t, i, 1.0, 1.0) for t, i in _exact(words, items.short)]
            yield _rows(part, [(t, items.ids[i], *shares) for (t, i), shares in found.items()] + exact)

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text", least_words: int = 1) -> DataFrame:
    """Rows ``(id, item_id, item_share, answer_share)``: which documents hold which items, and how much of them.

    Items of fewer than ``least_words`` words are left out.
    """
    texts = docs.select(whole_id(docs, id_column).alias("id"), F.col(text_column).alias("text"))
    schema = "id long, item_id long, item_share double, answer_share double"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark, item_column, item_text, least_words):
        space = latent_space(texts, items.terms) if items.words else (None, None)
        found = found.union(texts.mapInArrow(_search(items, *space), schema))
    return found


def drop_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of ``least_words`` words or more; any text can hold shorter ones by chance."""
    key = free_names(docs, "key")[0]
    # Ids can be null or repeated, so a document is named by its id and text.
    named = docs.withColumn(key, F.xxhash64(id_column, text_column))
    leaks = benchmark_leaks(named, benchmark, key, text_column, least_words=least_words).select(F.col("id").alias(key)).distinct()
    return named.join(leaks, key, "left_anti").select(*docs.columns)


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of ``documents`` that hold items of ``benchmark``, with the share of the item and its answer found."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return benchmark_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark"))).withColumnRenamed("id", "doc_id")

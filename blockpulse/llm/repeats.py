"""Remove passages that an earlier document already holds (substring dedup).

A passage is repeated when ``window`` consecutive words of a document also
stand in a document with a smaller id.  Every word covered by such a window
goes; windows are judged on the input, not on what is left.

Method: recompression.  In each round, runs of one word and then pairs of
neighbouring symbols are replaced by new symbols.  A new symbol's name is a
fingerprint of what it stands for, so equal passages get equal symbols in
every task, except near their ends, where a neighbour outside the passage can
join in.  Each symbol therefore carries the range of words that decided it; a
window holds a symbol only if it holds that whole range.  After the rounds a
symbol stands for about eight words, and every window is filed under one of
the symbols it holds.  Windows can only be equal if they are filed under the
same symbol, so Spark looks for symbols that several documents share:

1. Per symbol, one aggregation finds the first document and whether all
   occurrences lie in the same words.  If they do, every window filed there
   is repeated, and the first document is known.
2. Where the surrounding words differ (the ends of a repeat), all windows filed
   there are repeated if an earlier document has the same words around the symbol.
   Only the first document with these words has its windows compared one by one,
   through 128-bit fingerprints.

Texts are moved by id alone; a symbol or window in very many documents is
aggregated before the shuffle and joined by a join that Spark can split.

Defined results: a null text has no words and stays null; a text shorter than
the window stays as it is; rows with a null id count as later than all others;
rows that share an id do not repeat each other; an empty table gives an empty
table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockpulse.llm.columns import free_names, join_summary, whole_id
from blockpulse.llm.words import Powers, Words, mix, prefix_sums, span_hash, split_words, text_slices
from blockpulse.session import materialize, table_path

#: Rounds of pair compression.  Symbols then stand for about eight words, few
#: enough for a window of 50 to hold at least one.
ROUNDS = 7

_LAST_ID = (1 << 63) - 1
_FAR = np.int64(1) << np.int64(50)
_RUN = np.uint64(0xA0761D6478BD642F)
_PAIR = np.uint64(0xE7037ED1A0B428DB)
_WORDS = Powers(0x2545F4914F6CDD1D)
_AGAIN = Powers(0x5851F42D4C957F2D)


def _merge_runs(sym, lo, hi, text):
    """Replace each run of one symbol by a symbol for the run."""
    n = len(sym)
    starts = np.ones(n, dtype=bool)
    starts[1:] = (sym[1:] != sym[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(starts)
    size = np.diff(np.append(at, n))
    after = at + size
    owner = text[at]
    # Where a run ends is decided by its neighbours; at a text's edge nothing decides it.
    before_in = (at > 0) & (text[at - 1] == owner)
    after_in = (after < n) & (text[np.minimum(after, n - 1)] == owner)
    name = np.where(size > 1, mix(sym[at] * _RUN + size.astype(np.uint64)), sym[at])
    return name, np.where(before_in, lo[at - 1], -_FAR), np.where(after_in, hi[np.minimum(after, n - 1)], _FAR), owner


def _merge_pairs(sym, lo, hi, text, turn: int):
    """Replace pairs of a left and a right symbol; each round deals the sides anew."""
    n = len(sym)
    right = (mix(sym + np.uint64(turn)) & np.uint64(1)).astype(bool)
    joined = text[1:] == text[:-1]
    head = np.zeros(n, dtype=bool)
    head[:-1] = ~right[:-1] & right[1:] & joined
    tail = np.zeros(n, dtype=bool)
    tail[1:] = head[:-1]
    # A left symbol depends on what follows it, a right symbol on what precedes it.
    new_hi, new_lo = hi.copy(), lo.copy()
    new_hi[:-1] = np.where(right[:-1], hi[:-1], np.where(joined, hi[1:], _FAR))
    new_lo[1:] = np.where(right[1:], np.where(joined, lo[:-1], -_FAR), lo[1:])
    if not right[-1]:
        new_hi[-1] = _FAR
    if right[0]:
        new_lo[0] = -_FAR
    name = sym.copy()
    at = np.flatnonzero(head)
    name[at] = mix(sym[at] * _PAIR + mix(sym[at + 1]))
    keep = ~tail
    return name[keep], new_lo[keep], new_hi[keep], text[keep]


def symbols(words: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the last round's symbols, and the word range that decided each.

    Symbols that depend on a text's edge are left out: no window decides them.
    """
    at = np.arange(len(words), dtype=np.int64)
    sym, lo, hi, text = words.ids, at, at + 1, words.text
    if len(sym):
        sym, lo, hi, text = _merge_runs(sym, lo, hi, text)
        for turn in range(rounds):
            sym, lo, hi, text = _merge_pairs(sym, lo, hi, text, turn)
    inner = (lo >= 0) & (hi <= len(words))
    return sym[inner], lo[inner], hi[inner]


class Filed:
    """All windows of some texts, filed under symbols.

    Row ``i`` says that the windows starting at words ``begin[i]`` to
    ``last[i]`` are filed under ``name[i]``; ``span[i]`` is a fingerprint of
    all words that they cover.
    """

    def __init__(self, words: Words, window: int, rounds: int = ROUNDS):
        self.words, self.window = words, window
        n = len(words)
        self.sums = prefix_sums(words.ids, _WORDS)
        sym, lo, hi = symbols(words, rounds)
        fits = hi - lo <= window
        sym, lo, hi = sym[fits], lo[fits], hi[fits]
        start = np.arange(n, dtype=np.int64)
        whole = start + window <= words.first[words.text + 1]
        # The window at word s holds the symbols first_held[s]:end_held[s].
        first_held = np.concatenate(([0], np.cumsum(np.bincount(lo, minlength=n))))[:n]
        ended = np.cumsum(np.bincount(hi, minlength=n + 1))
        end_held = ended[np.minimum(start + window, n)]
        held = whole & (first_held < end_held)
        # Windows that hold the same symbols choose alike: the least of their scrambled names.
        new = np.ones(n, dtype=bool)
        new[1:] = (first_held[1:] != first_held[:-1]) | (end_held[1:] != end_held[:-1]) | (held[1:] != held[:-1]) | (words.text[1:] != words.text[:-1])
        group = np.flatnonzero(new & held)
        chosen = first_held[group].copy()
        rank = mix(sym ^ _RUN)
        stop = end_held[group]
        for step in range(1, int((stop - chosen).max()) if len(group) else 0):
            other = first_held[group] + step
            better = np.flatnonzero(other < stop)
            better = better[rank[other[better]] < rank[chosen[better]]]
            chosen[better] = other[better]
        pick = np.full(n, -1, dtype=np.int64)
        ends = np.append(np.flatnonzero(new), n)
        sizes = ends[np.searchsorted(ends, group, side="right")] - group
        pick[held] = np.repeat(chosen, sizes)
        # A row for each stretch of windows with one choice; windows without a symbol stand alone.
        opens = whole.copy()
        opens[1:] &= (pick[1:] != pick[:-1]) | (pick[1:] < 0) | (words.text[1:] != words.text[:-1])
        self.begin = np.flatnonzero(opens)
        closes = whole.copy()
        closes[:-1] &= opens[1:] | ~whole[1:]
        self.last = np.flatnonzero(closes)
        self.text = words.text[self.begin]
        self.span = span_hash(self.sums, self.begin, self.last + window, _WORDS)
        of = pick[self.begin]
        self.name = np.where(of >= 0, sym[of] if len(sym) else np.uint64(0), self.span ^ _PAIR) if len(self.begin) else self.span

    def windows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and first word of every window filed in the given rows."""
        sizes = self.last[rows] - self.begin[rows] + 1
        row = np.repeat(rows, sizes)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return row, self.begin[row] + offset

    def prints(self, start: np.ndarray) -> np.ndarray:
        """Fingerprints of the windows that begin at the given words."""
        return span_hash(self.sums, start, start + self.window, _WORDS)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _among(text: np.ndarray, values: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value stands in the list of its text (null: an empty list)."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    if not sizes.any():
        return np.zeros(len(values), dtype=bool)
    held = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    of = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    return np.isin(mix(values + text.astype(np.uint64) * _RUN), mix(held + of * _RUN))


def _file(window: int):
    """Arrow step: a row (name, span, id) for each row of :class:`Filed`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            filed = Filed(split_words(part.column("text")), window)
            yield pa.RecordBatch.from_arrays([_signed(filed.name), _signed(filed.span), part.column("id").take(pa.array(filed.text))], ["name", "span", "id"])

    return run


def _open_windows(window: int):
    """Arrow step: fingerprints of the windows in the stretches of ``open``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            filed = Filed(split_words(part.column("text")), window)
            row, start = filed.windows(np.flatnonzero(_among(filed.text, filed.span, part.column("open"))))
            again = span_hash(prefix_sums(filed.words.ids, _AGAIN), start, start + window, _AGAIN)
            yield pa.RecordBatch.from_arrays([_signed(filed.prints(start)), _signed(again), part.column("id").take(pa.array(filed.text[row]))], ["print", "again", "id"])

    return run


def _kept(words: Words, gone: np.ndarray, texts: pa.Array) -> pa.Array:
    """The texts without the words that are gone; other text stays as it is."""
    changed = np.unique(words.text[gone])
    if not len(changed):
        return texts
    out = texts.to_pylist()
    for i in changed.tolist():
        a, b = words.first[i], words.first[i + 1]
        stays = np.concatenate(([False], ~gone[a:b], [False]))
        edges = np.flatnonzero(stays[1:] != stays[:-1]).reshape(-1, 2) + a
        # Each stretch of kept words takes along the white space that follows it, if more follows.
        pieces = [words.data[words.begin[x] : words.begin[y] if y < b else words.end[y - 1]].tobytes() for x, y in edges.tolist()]
        out[i] = b"".join(pieces).decode("utf-8", "replace").rstrip(" \t\n\r\x0b\x0c")
    return pa.array(out, texts.type)


def _cut(window: int, text: str, known: str, repeated: str, names: list[str]):
    """Arrow step: drop the words of repeated windows and count them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            texts = part.column(text)
            words = split_words(texts)
            gone = np.zeros(len(words) + 1, dtype=np.int32)
            if part.column(known).null_count + part.column(repeated).null_count < 2 * part.num_rows:
                filed = Filed(words, window)
                sure = _among(filed.text, filed.span, part.column(known))
                np.add.at(gone, filed.begin[sure], 1)
                np.add.at(gone, filed.last[sure] + window, -1)
                rows = np.flatnonzero(~sure & np.isin(filed.text, np.flatnonzero(part.column(repeated).is_valid().to_numpy(zero_copy_only=False))))
                row, start = filed.windows(rows)
                start = start[_among(filed.text[row], filed.prints(start), part.column(repeated))]
                np.add.at(gone, start, 1)
                np.add.at(gone, start + window, -1)
            gone = np.cumsum(gone[:-1]) > 0
            removed = np.add.reduceat(np.append(gone, False), np.minimum(words.first[:-1], len(gone)), dtype=np.int64) * (words.counts > 0)
            held = {name: part.column(name) for name in names} | {text: _kept(words, gone, texts)}
            yield pa.RecordBatch.from_arrays([*held.values(), pa.array(words.counts.astype(np.int64)), pa.array(removed)], [*held, "n_words", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, plus ``n_words`` and ``n_removed``.

    All other columns stay, but for any called ``n_words`` or ``n_removed``,
    which are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    texts = docs.select(F.coalesce(whole_id(docs, id_column), F.lit(_LAST_ID)).alias("id"), F.col(text_column).alias("text"))

    filed = texts.mapInArrow(_file(window), "name long, span long, id long")
    shared = (
        filed.groupBy("name")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), (F.min("span") == F.max("span")).alias("alike"))
        .where("first_id < last_id")
        .drop("last_id")
    )
    held = materialize(spark, join_summary(filed, shared, ["name"]).where("not alike or id > first_id").drop("first_id"), "shared-symbols")
    mixed = held.where("not alike").drop("alike")
    spans = mixed.groupBy("name", "span").agg(F.min("id").alias("first_id"))
    verdicts = join_summary(mixed, spans, ["name", "span"]).select("id", "span", (F.col("id") > F.col("first_id")).alias("later"))
    found = (
        held.where("alike").select("id", "span", F.lit(True).alias("later"))
        .union(verdicts)
        .groupBy("id")
        .agg(F.collect_set(F.when(F.col("later"), F.col("span"))).alias("known"), F.collect_set(F.when(~F.col("later"), F.col("span"))).alias("open"))
    )
    found = materialize(spark, found, "shared-stretches")

    windows = texts.join(found.where(F.size("open") > 0).select("id", "open"), "id").mapInArrow(_open_windows(window), "print long, again long, id long")
    windows = materialize(spark, windows, "open-windows")
    first = windows.groupBy("print", "again").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id").drop("last_id")
    repeated = join_summary(windows, first, ["print", "again"]).where("id > first_id").groupBy("id").agg(F.collect_set("print").alias("repeated"))

    key, known, again = free_names(docs, "id", "known", "repeated")
    verdict = found.where(F.size("known") > 0).select(F.col("id").alias(key), F.col("known").alias(known))
    more = repeated.select(F.col("id").alias(key), F.col("repeated").alias(again))
    joined = docs.withColumn(key, F.coalesce(whole_id(docs, id_column), F.lit(_LAST_ID))).join(verdict, key, "left").join(more, key, "left").drop(key)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(_cut(window, text_column, known, again, docs.columns), schema)


def words_sha256(text: F.Column | str) -> F.Column:
    """SHA-256 of a text's words joined by single spaces."""
    spaced = F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.encode(F.trim(spaced), "UTF-8"), 256)


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, how many a repeated 50-word passage removes, and a digest of the rest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", words_sha256("text").alias("kept_sha256"))

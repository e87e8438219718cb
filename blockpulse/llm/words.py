"""Split Arrow text columns into words, as flat NumPy arrays.

A word is a longest run of characters other than the six ASCII white-space
characters (space, and U+0009 to U+000D).  In UTF-8 no other character holds
one of their bytes, so words are found on the raw bytes of a whole batch of
texts at once, without a Python object per word.

Every word gets a 64-bit fingerprint that depends on its bytes alone, so the
same word has the same fingerprint in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text handled at once inside a task.  Arrays take about 60 bytes per byte of text.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x



class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base & _MASK, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``n`` powers at least, of the base and of its inverse."""
        if len(self.up) < n:
            size = 1 << int(n - 1).bit_length()
            steps = np.full(size, self.base, dtype=np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = self.inverse
            self.down = np.multiply.accumulate(steps)
        return self.up, self.down


_powers = Powers(_BASE)


def prefix_sums(values: np.ndarray, powers: Powers) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` gets the fingerprint of any span."""
    up, _ = powers.upto(len(values) + 1)
    sums = np.empty(len(values) + 1, dtype=np.uint64)
    sums[0] = 0
    np.multiply(values, up[: len(values)], out=sums[1:], casting="unsafe", dtype=np.uint64)
    np.cumsum(sums[1:], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray, powers: Powers) -> np.ndarray:
    """Fingerprints of the spans ``[begin, end)``; equal spans get equal values."""
    _, down = powers.upto(len(sums))
    return mix((sums[end] - sums[begin]) * down[begin])


@dataclass
class Words:
    """The words of some texts, in order.

    ``ids`` holds the fingerprints, ``text`` the index of each word's text,
    ``begin`` and ``end`` its byte range in ``data``, and words
    ``first[i]:first[i + 1]`` belong to text ``i``.
    """

    ids: np.ndarray
    text: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (null: none), and the offset where each begins."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    held = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, dtype=np.uint8)
    return held, at - at[0]


def split_words(texts: pa.Array, byte_map: np.ndarray | None = None) -> Words:
    """Words of each text.

    ``byte_map`` (256 values) replaces bytes before splitting, for callers that
    want words without case or punctuation.
    """
    data, at = text_bytes(texts)
    if byte_map is not None:
        data = np.take(byte_map, data)
    blank = (data == 0x20) | (data - np.uint8(0x09) < np.uint8(5))
    opens, closes = ~blank, ~blank
    opens[1:] &= blank[:-1]
    closes[:-1] &= blank[1:]
    filled = np.flatnonzero(at[1:] > at[:-1])  # a word never runs on into the next text
    opens[at[filled]] = ~blank[at[filled]]
    closes[at[filled + 1] - 1] = ~blank[at[filled + 1] - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = prefix_sums(data + np.uint8(1), _powers)  # no UTF-8 byte is 0xFF, and none counts as nothing
    ids = span_hash(sums, begin, end, _powers)
    first = np.searchsorted(begin, at)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first))
    return Words(ids, text, first, begin, end, data)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows that hold at most ``most`` bytes of text.

    A text longer than that is a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(at, at[row] + most, side="right")) - 1)
            stop = min(stop, batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for integers faster than ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]

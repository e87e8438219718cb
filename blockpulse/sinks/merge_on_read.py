"""Keyed tables that absorb increments by appending deltas, aggregated on read.

Rewriting a large keyed table for every increment costs the size of the
table, and with uniformly hashed keys every increment touches every part of
it.  Here each increment is committed as a *delta* version holding only its
own per-key summary; readers fold the latest *base* and the deltas after it
with the table's aggregation.  Every ``compact_every`` deltas, the folded
result is written as a new base, so reads stay bounded.  Versions and their
kind are recorded in the snapshot commit log, so a crashed commit is never
seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockpulse.session import read_existing
from blockpulse.sinks.snapshots import COMMITS, SnapshotTable

BASE = "base"
DELTA = "delta"


class MergeOnReadTable:
    """Named parts, each kept as a base plus appended deltas and folded on read.

    ``folds`` maps a part name to the function that folds stacked rows of that
    part into its current rows (for example a ``groupBy`` over the key).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folds: dict[str, Callable[[DataFrame], DataFrame]],
        compact_every: int = 8,
    ):
        self.snapshots = SnapshotTable(spark, path)
        self.spark = spark
        self.folds = folds
        self.compact_every = compact_every
        self._layout: tuple[int | None, list[int]] | None = None

    def _versions(self) -> tuple[int | None, list[int]]:
        """(latest base version, delta versions after it)."""
        if self._layout is None:
            log = read_existing(self.spark, f"{self.snapshots.path}/{COMMITS}")
            rows = [] if log is None else log.select("version", "kind").collect()
            bases = [r.version for r in rows if r.kind == BASE]
            base = max(bases) if bases else None
            deltas = sorted(r.version for r in rows if r.kind == DELTA and (base is None or r.version > base))
            self._layout = (base, deltas)
        return self._layout

    def stacked(self, part: str) -> DataFrame | None:
        """All stored rows of ``part`` (latest base and later deltas), not yet folded."""
        base, deltas = self._versions()
        paths = ([self.snapshots.part_path(base, part)] if base is not None else []) + [
            self.snapshots.part_path(v, part) for v in deltas
        ]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def current(self, part: str) -> DataFrame | None:
        """The folded rows of ``part``."""
        rows = self.stacked(part)
        return None if rows is None else self.folds[part](rows)

    def append(self, deltas: dict[str, DataFrame]) -> int:
        """Commit ``deltas`` as a new version; every few versions, as a compacted base."""
        _, later = self._versions()
        if len(later) + 1 >= self.compact_every:
            parts = {}
            for name, delta in deltas.items():
                stored = self.stacked(name)
                rows = delta if stored is None else stored.unionByName(delta)
                parts[name] = self.folds[name](rows)
            version = self.snapshots.commit(parts, kind=BASE)
        else:
            version = self.snapshots.commit(deltas, kind=DELTA)
        self._layout = None
        return version

"""Versioned Parquet snapshots: a keyed table replaced atomically, version by version.

A commit writes every part of the new version under ``v=<n>/<part>`` and
only then appends ``n`` to the commit log.  Readers take the highest version
in the log, so a crashed commit is invisible and is simply written again by
the retry (the version folder is overwritten).  Old versions are kept; the
table never deletes anything it did not write in the same commit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockpulse.session import read_existing

COMMITS = "_commits"


class SnapshotTable:
    """A folder of committed table versions, each made of named parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._latest: int | None = None
        self._known = False

    def version(self, below: int | None = None) -> int | None:
        """Latest committed version (below ``below`` if given), or None.

        The latest version is looked up once per handle and kept until this
        handle commits; one writer per table is assumed.
        """
        if below is None and self._known:
            return self._latest
        log = read_existing(self.spark, f"{self.path}/{COMMITS}")
        if log is None:
            found = None
        else:
            if below is not None:
                log = log.where(F.col("version") < F.lit(below))
            found = log.agg(F.max("version")).first()[0]
        if below is None:
            self._latest, self._known = found, True
        return found

    def part_path(self, version: int, part: str) -> str:
        return f"{self.path}/v={version:08d}/{part}"

    def read(self, part: str, version: int | None = None) -> DataFrame | None:
        """A part of the given (default: latest) version, or None if there is none."""
        v = self.version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self.part_path(v, part))

    def commit(self, parts: dict[str, DataFrame | Callable[[dict], DataFrame]], kind: str = "full") -> int:
        """Write ``parts`` as the next version, then record it in the commit log."""
        current = self.version()
        return self.commit_version(1 if current is None else current + 1, parts, kind)

    def commit_version(
        self, nxt: int, parts: dict[str, DataFrame | Callable[[dict], DataFrame]], kind: str = "full"
    ) -> int:
        """Write ``parts`` as version ``nxt`` (replacing a half-written one) and log it.

        A part may be a function of the parts written before it (read back
        from storage), so derived parts never recompute their inputs' plans.
        """
        written: dict[str, DataFrame] = {}
        for name, part in parts.items():
            df = part(written) if callable(part) else part
            df.write.mode("overwrite").parquet(self.part_path(nxt, name))
            written[name] = self.spark.read.parquet(self.part_path(nxt, name))
        entry = self.spark.createDataFrame(
            [(nxt, dt.datetime.now(dt.timezone.utc), kind)], "version bigint, committed_at timestamp, kind string"
        )
        entry.write.mode("append").parquet(f"{self.path}/{COMMITS}")
        self._latest, self._known = nxt, True
        return nxt

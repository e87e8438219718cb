"""Show how text filters interact: what each removes in every order, and its fair share.

A filter's count of removed documents depends on which filters ran before it.
This audit gives that count for every order of the filters, and the filter's
total over all orders (its Shapley value times the number of orders).

Method: forward-backward path counting.  A set of filters that already ran is a
state; the states form a lattice, with an edge for each filter that can run
next, and an order is a path from the empty set to the full one.

1. Every document is reduced to the set of filters it fails.  One aggregation
   counts documents per part and set, so what follows never sees documents.
2. Each edge gets its counts from those sets: what the filter removes in that
   state, and what it would also have removed had others not been faster.
3. One sweep forward counts the paths that reach each state, one backward the
   paths that leave it.  Their product is the number of orders through an edge
   and weighs the edge's removals for the Shapley total.
4. The steps of each order are read from the same edges.

Copies count as a filter too: of the rows with one text, all but the first by id
fail it.  Rows are never gathered per text; the first row of each text comes from
one aggregation, which also holds for a text that a third of all rows share.

Defined results: a null text counts as empty; an empty text has no words and no
characters, so it fails no share; rows that repeat both id and text are copies of
each other, and one of them stays; a null id comes last; a null part is the empty
string; documents without labels count as neither good nor toxic; an empty table
gives no rows.  Columns besides the named ones are ignored.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockpulse.session import materialize, table_path

WORD = r"[^\x20\x09-\x0D]+"

Edge = tuple[int, int]


def path_counts(n: int) -> dict[Edge, int]:
    """How many orders of ``n`` filters run filter ``f`` in state ``s``, for every edge ``(s, f)``.

    A state is a bit mask of the filters that already ran.
    """
    full = (1 << n) - 1
    reach, leave = [0] * (full + 1), [0] * (full + 1)
    reach[0] = leave[full] = 1
    edges = [(state, f) for state in range(full + 1) for f in range(n) if not state >> f & 1]
    for state, f in edges:  # states in rising order: all that lead to one come before it
        reach[state | 1 << f] += reach[state]
    for state, f in reversed(edges):
        leave[state] += leave[state | 1 << f]
    return {(state, f): reach[state] * leave[state | 1 << f] for state, f in edges}


def text_filters(text: Column) -> dict[str, Column]:
    """The default filters: letter to the condition under which a text fails."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, filters: dict[str, Column], part_column: str, id_column: str, text_column: str) -> DataFrame:
    """Rows ``(id, part, failed, digest)``: the filters that each document fails as a bit mask, and a digest of its text."""
    failed = sum((F.when(F.coalesce(condition, F.lit(False)), 1 << i).otherwise(0) for i, condition in enumerate(filters.values())), F.lit(0))
    return docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
        F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256).alias("digest"),
    )


def failure_sets(rows: DataFrame, n: int) -> DataFrame:
    """Documents per ``(part, failed)``, with how many are good and toxic; bit ``n`` marks copies of an earlier row's text."""
    counts = [F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    row = F.struct(F.col("id").isNull().alias("last"), "id", "part", "failed", "good", "toxic")
    firsts = rows.groupBy("digest").agg(F.min(row).alias("row")).select("row.*")
    every, first = (r.groupBy("part", "failed").agg(*counts) for r in (rows, firsts))
    # All rows count as copies; then each text's first row moves to the set without that failure.
    less = [(-F.col(c)).alias(c) for c in ("docs", "good", "toxic")]
    moved = every.withColumn("failed", F.col("failed") + (1 << n)).union(first.select("part", F.col("failed") + (1 << n), *less)).union(first)
    return moved.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])


def edge_counts(sets: DataFrame, n: int) -> DataFrame:
    """Counts of every edge ``(state, filter)`` of the lattice, per part, and the filter's total over all orders."""
    edges = F.array(*[F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"), F.lit(1 << f).alias("bit"), F.lit(w).cast("long").alias("orders")) for (s, f), w in path_counts(n).items()])
    rows = sets.select("*", F.explode(edges).alias("edge")).select("*", "edge.*")
    fails, before = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("state")) != 0

    def count(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).alias(column)

    counted = rows.groupBy("part", "state", "filter", "orders").agg(
        count("docs", ~fails & ~before).alias("kept"),
        count("docs", fails & ~before).alias("removed"),
        count("docs", fails & before).alias("redundant"),
        count("docs", F.col("failed") == F.col("bit")).alias("unique_fails"),
        count("good", fails & ~before).alias("good_lost"),
        count("toxic", fails & ~before).alias("toxic_lost"),
    )
    shares = counted.groupBy("part", "filter").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    return counted.drop("orders").join(shares, ["part", "filter"])


def audit_filters(
    docs: DataFrame, labels: DataFrame | None = None, filters: dict[str, Column] | None = None, copies: str = "E", part_column: str = "source", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """A row per part, order of the filters and step: what the step's filter keeps and removes.

    ``filters`` maps a letter to the condition under which a document fails
    (:func:`text_filters` by default); ``copies`` names the filter that removes
    repeated texts.  ``labels`` has ``quality`` and ``toxic`` per id.

    Columns: ``part``, ``filter_order``, ``step``, ``kept`` (after this step),
    ``removed`` (here), ``redundant`` (fails this filter, but was removed
    earlier), ``unique_fails`` (fails only this filter), ``good_lost`` and
    ``toxic_lost`` (among those removed here), ``shapley`` (removed by the
    filter, summed over all orders).
    """
    filters = filters or text_filters(F.coalesce(F.col(text_column), F.lit("")))
    rows = failed_filters(docs, filters, part_column, id_column, text_column)  # before any shuffle, so that no text has to move
    good = toxic = F.lit(0).cast("long")
    if labels is not None:
        known = labels.groupBy(F.col(id_column).alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("harm"))
        rows = rows.join(known, "id", "left")
        good, toxic = (F.when(F.col(c) == 1, 1).otherwise(0).cast("long") for c in ("quality", "harm"))
    rows = materialize(docs.sparkSession, rows.select("id", "part", "failed", "digest", good.alias("good"), toxic.alias("toxic")), "failed-filters")
    letters = [*filters, copies]
    edges = materialize(docs.sparkSession, edge_counts(failure_sets(rows, len(filters)), len(letters)), "filter-edges")
    steps = [
        ("".join(letters[f] for f in order), step + 1, sum(1 << f for f in order[:step]), f)
        for order in permutations(range(len(letters)))
        for step, f in enumerate(order)
    ]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return edges.join(orders, ["state", "filter"]).select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five common text filters interact on ``documents``, per source."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "source")
    return audit_filters(docs, spark.read.parquet(table_path(tables_dir, "labels")))

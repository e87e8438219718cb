"""Find documents whose word n-gram sets overlap (n-gram Jaccard join).

Two documents are linked when the Jaccard similarity of their sets of five-word
n-grams is at least 0.8.  A text of fewer words has one n-gram: all its words.

Method: MinHash banding.

1. One pass over the texts gives each its MinHash bands.  The number of bands,
   and of hashes in a band, follows from the recall wanted for a pair right at
   the threshold.  Texts with the same words form one class here, so copies
   cost nothing later.
2. A shuffle on band hashes ties each class to the first one in its bucket.
   The components of these ties are groups of candidates; no pair is written.
3. Each group is cut into blocks of bounded length.  Every two blocks of a group
   meet in one task, which compares the full n-gram sets of all pairs between
   them and returns only counts and one tie per linked text.
4. The components of the verified ties are the result's groups.

Defined results: a text without words (null too) is linked to nothing and is a
group of its own; repeated rows are copies of each other; a null id counts as
later than all others, and a group of such documents has a null id; an empty
table gives an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockpulse.llm.columns import free_names, join_summary, whole_id
from blockpulse.llm.components import connected_components
from blockpulse.llm.words import Powers, mix, prefix_sums, span_hash, split_words, text_slices
from blockpulse.session import materialize, table_path

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.995
MOST_HASHES = 256
#: Texts in a block, and their bytes; two blocks at most are compared in one task.
BLOCK = 200
BLOCK_BYTES = 4 << 20

_GRAMS = Powers(0x2545F4914F6CDD1D)
_AGAIN = Powers(0x5851F42D4C957F2D)
_LAST_ID = (1 << 63) - 1


def band_plan(threshold: float = THRESHOLD, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands, and rows in a band, for the most selective bands that keep the recall.

    A pair of similarity ``s`` shares a band of ``r`` rows with probability
    ``s ** r``, and one of ``b`` bands with ``1 - (1 - s ** r) ** b``.
    """
    for rows in range(most_hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows))) if threshold < 1 else 1
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall with so few hashes")


def ngram_hashes(texts: pa.Array, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all word n-grams, where each text's begin, and two fingerprints of the whole text."""
    words = split_words(texts)
    sums = prefix_sums(words.ids, _GRAMS)
    counts = np.where(words.counts > 0, np.maximum(words.counts - n + 1, 1), 0)
    first = np.concatenate(([0], np.cumsum(counts)))
    owner = np.repeat(np.arange(len(texts)), counts)
    begin = words.first[owner] + np.arange(first[-1]) - first[owner]
    end = np.minimum(begin + n, words.first[owner + 1])
    whole = span_hash(sums, words.first[:-1], words.first[1:], _GRAMS)
    again = span_hash(prefix_sums(words.ids, _AGAIN), words.first[:-1], words.first[1:], _AGAIN)
    return span_hash(sums, begin, end, _GRAMS), first, whole, again


def _sign(n: int, bands: int, rows: int):
    """Arrow step: fingerprints and band hashes of each text that has words."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    factors, shifts = (seeds[::2] | np.uint64(1)).astype(np.uint32), seeds[1::2].astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            grams, first, whole, again = ngram_hashes(part.column("text"), n)
            filled = np.flatnonzero(np.diff(first))
            small, at = (grams >> np.uint64(32)).astype(np.uint32), first[filled]
            out = np.empty((len(filled), bands), dtype=np.uint64)
            for band in range(bands if len(filled) else 0):
                code = np.full(len(filled), band + 1, dtype=np.uint64)
                for k in range(band * rows, (band + 1) * rows):
                    code = mix(code ^ np.minimum.reduceat(small * factors[k] + shifts[k], at))
                out[:, band] = code
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1, dtype=np.int32) * bands), pa.array(out.ravel().view(np.int64)))
            ids, kept, size = part.select(["id", "text_hash", "size"]).take(pa.array(filled)).columns
            yield pa.RecordBatch.from_arrays([ids, kept, size, pa.array(whole[filled].view(np.int64)), pa.array(again[filled].view(np.int64)), lists], ["id", "text_hash", "size", "print", "again", "bands"])

    return run


def linked_pairs(grams: np.ndarray, first: np.ndarray, threshold: float) -> np.ndarray:
    """Which of some texts are linked, as a square matrix, from their full n-gram sets."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    sizes = np.bincount(owner, minlength=n)
    starts = np.ones(len(grams), dtype=bool)
    starts[1:] = grams[1:] != grams[:-1]
    column = np.cumsum(starts) - 1
    held = np.bincount(column) if len(column) else np.zeros(0, dtype=np.int64)
    shared = held[column] > 1
    column, owner = (np.cumsum(held > 1) - 1)[column[shared]], owner[shared]
    common = np.zeros((n, n), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        table = np.zeros((n, min(4096, int(column[-1]) + 1 - low)), dtype=np.float32)
        table[owner[a:b], column[a:b] - low] = 1
        common += table @ table.T
    either = sizes[:, None] + sizes[None, :] - common
    linked = common >= threshold * either - 1e-6 * np.maximum(either, 1)
    linked &= (sizes > 0)[:, None] & (sizes > 0)[None, :]
    np.fill_diagonal(linked, False)
    return linked


def _compare(n: int, threshold: float):
    """Arrow step for two blocks of a group: each text's links, and its tie to the least text it is joined with."""

    def run(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        _, once = np.unique(node, return_index=True)  # a repeated row brings its text again
        table, node = table.take(pa.array(once)), node[once]
        grams, first, _, _ = ngram_hashes(table.column("text"), n)
        linked = linked_pairs(grams, first, threshold)
        block = table.column("block").to_numpy()
        if table.column("one").to_numpy()[0] != table.column("other").to_numpy()[0]:
            linked &= block[:, None] != block[None, :]
        links = linked @ table.column("copies").to_numpy()
        tie = np.arange(len(node))
        while True:
            least = np.minimum(tie, np.where(linked, tie[None, :], len(node)).min(axis=1))
            if (least == tie).all():
                break
            tie = least
        some = np.flatnonzero(linked.any(axis=1))
        return pa.table({"node": node[some], "tie": node[tie[some]], "links": links[some].astype(np.int64)})

    return run


def near_copy_groups(docs: DataFrame, n: int = NGRAM, threshold: float = THRESHOLD, recall: float = RECALL, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row ``(id, text_hash, rows, first, group_id, n_links, stays)`` per id and text with words.

    ``rows`` counts equal input rows, ``group_id`` is the least id of the group,
    ``n_links`` how many other documents are linked to this one, and ``stays``
    marks one row of each group, that of the least id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(whole_id(docs, id_column), F.lit(_LAST_ID)).alias("id"), F.col(text_column).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    sized = texts.withColumn("size", F.octet_length("text").cast("long"))
    signed = materialize(spark, sized.mapInArrow(_sign(n, *band_plan(threshold, recall)), "id long, text_hash long, size long, print long, again long, bands array<long>"), "text-bands")

    classes = signed.groupBy("print", "again").agg(F.min(F.struct("id", "text_hash")).alias("first"), F.count("*").alias("copies"), F.max("size").alias("size"), F.first("bands").alias("bands"))
    classes = materialize(spark, classes.withColumn("node", F.monotonically_increasing_id()), "text-classes")

    banded = classes.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last").drop("last")
    ties = join_summary(banded, buckets, ["band"]).select(F.col("node").alias("a"), "b").distinct()
    groups = materialize(spark, connected_components(ties), "candidate-groups")

    groups = groups.join(classes.select("node", "first", "copies", "size"), "node")
    sizes = groups.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_BYTES)).alias("n_blocks"))
    blocks = join_summary(groups, sizes, ["root"])
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks")).select("node", "root", "copies", "block", "n_blocks", F.col("first.id").alias("id"), F.col("first.text_hash").alias("text_hash"))
    meeting = texts.join(blocks, ["id", "text_hash"]).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    meeting = meeting.select("node", "root", "copies", "text", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    compared = materialize(spark, meeting.groupBy("root", "one", "other").applyInArrow(_compare(n, threshold), "node long, tie long, links long"), "verified-links")

    joined = connected_components(compared.select(F.col("node").alias("a"), F.col("tie").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.drop("bands").join(joined, "node", "left").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    known = materialize(spark, known, "text-groups")
    heads = known.groupBy("root").agg(F.min("first").alias("head"))
    known = join_summary(known, heads, ["root"]).select("print", "again", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = signed.groupBy("id", "text_hash", "print", "again").agg(F.count("*").alias("rows"))
    return rows.join(known, ["print", "again"]).select(
        "id", "text_hash", "rows", F.when(F.col("head.id") < _LAST_ID, F.col("head.id")).alias("group_id"), "n_links",
        (F.struct("id", "text_hash") == F.col("head")).alias("stays"),
    )


def _with_groups(docs: DataFrame, id_column: str, text_column: str, **options) -> tuple[DataFrame, list[str]]:
    """``docs`` joined with their groups, and the names of the columns added: id, text hash, group, links, stays."""
    groups = near_copy_groups(docs, id_column=id_column, text_column=text_column, **options)
    names = free_names(docs, "id", "text_hash", "group_id", "n_links", "stays")
    keyed = docs.withColumns({names[0]: F.coalesce(whole_id(docs, id_column), F.lit(_LAST_ID)), names[1]: F.xxhash64(text_column)})
    return keyed.join(groups.drop("rows").toDF(*names), names[:2], "left"), names


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group, that of the least id; documents without words all stay."""
    joined, (key, text_hash, _, _, stays) = _with_groups(docs, id_column, text_column, **options)
    turn = free_names(joined, "turn")[0]
    # Equal rows share the join's keys, so telling them apart needs no further shuffle.
    numbered = joined.where(F.coalesce(stays, F.lit(True))).withColumn(turn, F.row_number().over(Window.partitionBy(key, text_hash).orderBy(F.lit(1))))
    return numbered.where(F.col(stays).isNull() | (F.col(turn) == 1)).select(*docs.columns)


def near_copy_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: the least id of its group of near copies, and how many documents it is linked to."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    joined, (_, _, group, links, _) = _with_groups(docs, "doc_id", "text")
    return joined.select("doc_id", F.coalesce(group, "doc_id").alias("group_id"), F.coalesce(links, F.lit(0)).alias("n_links"))

"""Mix sources to target weights by Pareto order sampling.

Each source gets a target size in words.  Every document of a source is taken
as many whole times as the target holds the source; what is still missing is
filled with a sample of fixed size.  For the sample, each document draws a
random number ``u`` from its id and text, and documents are taken in the order
of ``odds(u) / odds(inclusion)`` (Pareto order sampling), so documents with
higher inclusion odds come first more often.

Spark finds where each source's sample ends without sorting the source: it
sums sizes over ranges of the order, picks the range in which the target is
reached, and looks closer there.  Only sizes and order numbers are shuffled;
texts stay where they are.

Everything is built-in SQL functions; no Python runs on the executors.

Defined results: null and empty texts have size 0; a null source is a source of
its own, last in order; equal rows are taken alike; a source without words has
target 0; an empty table gives an empty table.  Results depend on the rows and
the seed alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockpulse.llm.columns import free_names
from blockpulse.session import materialize, table_path

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
#: The order has ``RANGES ** LEVELS`` places; each level looks at one range in ``RANGES``.
RANGES, LEVELS = 4096, 4


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)``: the total times ``share``, dealt by weight.

    Sources in code-point order (null last) take the weights in turn.  No target
    exceeds ``most`` times its source; the excess goes to the others by weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())  # a row per source, not per document
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = by_source.withColumn("weight", weight).withColumn("most", most * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight.  ``level`` is the words per
    # weight if all sources before this one are at their limit and none after it is.
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levelled = weighed.withColumn("level", level)
    limit = F.col("most") / F.col("weight")
    reached = F.min(F.when(F.col("level") <= limit, F.struct(limit.alias("limit"), "level"))).over(everything)["level"]
    return levelled.withColumn("reached", reached).select("source", "source_size", F.least(F.col("most"), F.coalesce("reached", F.lit(float("inf"))) * F.col("weight")).alias("target"))


def place(identity: list[Column], weight: Column, seed: int) -> Column:
    """A document's place in the Pareto order, from 0 to ``RANGES ** LEVELS - 1``.

    Within a source the inclusion odds are ``weight`` times a constant, which
    leaves the order as it is.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + 0.5) / float(1 << 53)
    ratio = u / (1 - u) / weight
    return F.least(F.floor(ratio / (1 + ratio) * float(RANGES**LEVELS)), F.lit(RANGES**LEVELS - 1)).cast("long")


def cut_places(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(source, cut)``: documents at places up to ``cut`` hold about the ``missing`` words of ``wanted``."""
    found = wanted.select(F.col("source").alias("of"), F.col("missing").alias("left"), F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        width = RANGES ** (LEVELS - level)
        here = sizes.join(found, F.col("source").eqNullSafe(F.col("of")) & (F.floor(F.col("place") / (width * RANGES)) == F.col("prefix")))
        ranges = here.groupBy("of", "left", F.floor(F.col("place") / width).alias("range")).agg(F.sum("size").alias("held"))
        upto = Window.partitionBy("of").orderBy("range")
        last = F.row_number().over(Window.partitionBy("of").orderBy(F.col("range").desc())) == 1
        summed = ranges.withColumn("upto", F.sum("held").over(upto)).withColumn("last", last)
        crossing = summed.where((F.col("upto") >= F.col("left")) | F.col("last")).groupBy("of").agg(F.min(F.struct("range", "upto", "held", "left")).alias("at"))
        found = crossing.select("of", (F.col("at.left") - F.col("at.upto") + F.col("at.held")).alias("left"), F.col("at.range").alias("prefix"), F.col("at.held").alias("held"))
    # The last place is taken if that comes nearer to the target than leaving it out.
    return found.select(F.col("of").alias("source"), (F.col("prefix") - F.when(F.col("left") * 2 >= F.col("held"), 0).otherwise(1)).alias("cut"))


def mix_sources(docs: DataFrame, text_column: str = "text", source_column: str = "source", id_column: str = "doc_id", seed: int = 7, **options) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how many times the mix takes each document.

    Longer documents have higher odds to be in the sample, by the logarithm of
    their size.  Columns of these names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    key, at = free_names(docs, "source_key", "place")
    size = n_words(F.col(text_column))
    # A generator keeps the words from being counted again for each use of the size.
    sized = docs.select("*", F.explode(F.array(size)).alias("size"))
    placed = sized.withColumn(at, place([F.col(id_column), F.col(text_column)], F.log2(F.col("size") + 2.0), seed))
    sizes = materialize(docs.sparkSession, placed.select(F.col(source_column).alias("source"), "size", F.col(at).alias("place")), "sizes")
    goals = targets(sizes, **options).withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    goals = goals.withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
    cuts = cut_places(sizes, goals.where("missing > 0")).select(F.col("source").alias("of"), "cut")
    plan = goals.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(F.col("source").alias(key), "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut"))
    plan = materialize(docs.sparkSession, plan, "source-plan")
    whole, cut = free_names(placed, "whole", "cut")
    plan = plan.withColumnsRenamed({"whole": whole, "cut": cut})
    copies = (F.col(whole) + F.when(F.col(at) <= F.col(cut), 1).otherwise(0)).cast("long")
    joined = placed.join(plan, F.col(source_column).eqNullSafe(F.col(key)))
    return joined.select(*docs.columns, "size", "source_size", "target", copies.alias("copies"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its size, its source's size and target, and the words that the mix takes from it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "text")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")

"""Quality rules whose limits adapt to each language and source.

Fixed limits ("at most 10% symbols") suit one kind of text and wrong another.
Here each text is measured once, and quantile sketches of the measures are
kept per language and source.  Sketches merge, so those of a whole language, and
of all documents, come from the same pass.  A group's limits lean on its language
as far as the group is small, and a language's on all documents: one more text
moves them a little and never switches them.  A text fails when a measure lies far
outside the middle half of its group.

Everything is built-in SQL functions; no Python runs on the executors.

Defined results: null and empty texts have no words and fail the base rule; a
null language or source is a group like any other; repeated rows are judged
each; an empty table gives an empty table.  Columns of the input that are called
like a count are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockpulse.llm.columns import free_names
from blockpulse.session import materialize, table_path

BLANKS = " \t\n\x0b\f\r"
REPEAT_WINDOW = 8

#: Number of texts at which a group counts half, and what it belongs to the other half.
HALF_WEIGHT = 100
#: How many times the spread of the middle half a measure may lie outside it.
REACH = 3.0
SKETCH_K = 800

#: Measures, the least spread that counts (so that a group of equal texts does
#: not reject the first that differs), and whether low values fail as well.
MEASURES = {
    "symbol_share": (0.02, False),
    "repeat_line_share": (0.15, False),
    "repeat_word_share": (0.095, False),
    "word_length": (0.5, True),
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text, as an array; empty for null and blank texts."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words covered by windows that occur twice or more in the same text."""

    def prints(hashes: Column) -> Column:
        every = F.transform(hashes, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, window)]))
        return F.slice(every, 1, F.greatest(F.size(hashes) - (window - 1), F.lit(0)))

    def repeats(placed: Column) -> Column:
        """First words of repeated windows: sorted by print, equal windows stand side by side."""

        def same(row: Column, other: Column) -> Column:
            return F.coalesce(row["print"] == F.get(placed, other)["print"], F.lit(False))

        return F.array_sort(F.transform(F.filter(placed, lambda row, i: same(row, i - 1) | same(row, i + 1)), lambda row: row["at"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda x, i: F.struct(x.alias("print"), i.alias("at"))))
        repeated = let(placed, lambda rows: let(repeats(rows), covered))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(repeated)

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(prints(hashes), count))


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with counts of each text: words, their characters, symbols, lines, repeated lines and repeated words."""
    docs = docs.drop(*COUNTS)
    text = F.coalesce(F.col(text_column), F.lit(""))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            let(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    # A generator keeps later filters and projections from repeating the work on the text.
    counted = docs.select("*", F.inline(F.transform(F.array(words_of(text)), counts)))
    return counted.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def _shares() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "repeat_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def limits(measured: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Lowest and highest value allowed for each measure, per language and source.

    The sketches are made once per group and merged for the wider groups.
    """
    shares = _shares()
    sketches = (
        measured.where("not base_failed")
        .groupBy(F.col(language).alias("language"), F.col(source).alias("source"))
        .agg(F.count("*").alias("texts"), *[F.kll_sketch_agg_double(share.cast("double"), F.lit(SKETCH_K)).alias(name) for name, share in shares.items()])
    )

    def wider(by: list[str], prefix: str) -> DataFrame:
        merged = [F.kll_merge_agg_double(name, F.lit(SKETCH_K)).alias(f"{prefix}_{name}") for name in MEASURES]
        return sketches.groupBy(*by).agg(F.sum("texts").alias(f"{prefix}_texts"), *merged)

    by_language = wider(["language"], "language").withColumnRenamed("language", "of")
    joined = sketches.join(by_language, F.col("language").eqNullSafe(F.col("of"))).drop("of").join(F.broadcast(wider([], "all")))  # one row

    def quantile(name: str, at: float) -> Column:
        """The group's quantile, drawn towards those of its language and of all texts."""
        own, language, every = (F.kll_sketch_get_quantile_double(f"{prefix}{name}", F.lit(at)) for prefix in ("", "language_", "all_"))
        near, far = (F.col(texts) / (F.col(texts) + HALF_WEIGHT) for texts in ("texts", "language_texts"))
        return near * own + (1 - near) * (far * language + (1 - far) * every)

    columns = []
    for name, (least_spread, low_fails) in MEASURES.items():
        quarter, three = quantile(name, 0.25), quantile(name, 0.75)
        spread = REACH * F.greatest(three - quarter, F.lit(least_spread))
        columns += [(quarter - spread if low_fails else F.lit(float("-inf"))).alias(f"least_{name}"), (three + spread).alias(f"most_{name}")]
    return joined.select("language", F.col("source").alias("of_source"), *columns)


def judge(measured: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """``measured`` with ``kept``: whether each text passes the base rule and the limits of its group."""
    measured = measured.drop("kept")
    bounds = limits(measured, language, source)
    names = dict(zip(bounds.columns, free_names(measured, *bounds.columns)))
    within = F.lit(True)
    for name, share in _shares().items():
        within &= F.coalesce(share.between(F.col(names[f"least_{name}"]), F.col(names[f"most_{name}"])), F.lit(True))
    same_group = F.col(language).eqNullSafe(F.col(names["language"])) & F.col(source).eqNullSafe(F.col(names["of_source"]))
    joined = measured.join(bounds.withColumnsRenamed(names), same_group, "left")
    return joined.select(*measured.columns, (~F.col("base_failed") & within).alias("kept"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its counts, whether it fails the base rule, and whether it is kept."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "lang", "source", "text")
    # The texts are read once; the counts are written, as both the limits and the verdicts need them.
    measured = materialize(spark, measure(docs).drop("text"), "text-measures")
    return judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

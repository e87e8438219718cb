"""Turn the table ``documents`` into a training mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
the next one gets.  All stages but the last return the columns of ``documents``;
the last adds how often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockpulse.llm.benchmark_leaks import drop_benchmark_leaks
from blockpulse.llm.mixing import mix_sources
from blockpulse.llm.near_copies import drop_near_copies
from blockpulse.llm.quality_model import fit_quality, held_out, keep_good
from blockpulse.llm.repeats import remove_repeats
from blockpulse.session import materialize, table_path


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects; it learns from the rows of ``labels`` that are not held out."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return keep_good(docs, fit_quality(docs, labels.where(~held_out())))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    cut = remove_repeats(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``."""
    return drop_benchmark_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by source weights; ``copies`` says how often the mix holds each."""
    return mix_sources(docs).where("copies > 0")


STAGES = [
    ("quality", keep_quality),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""From raw documents to training shards.

Each stage works on all documents that the stage before it kept, and is written
before the next one reads it.  Toxic documents, near duplicates and documents
with benchmark passages go; the rest is mixed by source and dealt into shards.

Documents need the columns doc_id, text and source; others may have any name and
come back unchanged, except that the last stage replaces shard and slot.  NULL
texts are empty texts, equal rows are near duplicates of each other, and an empty
table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm import decontamination, mixing, sharding, simhash, toxicity
from stowage.llm.staging import read_table, staged

SHARDS = 40
NEEDED = ("doc_id", "text", "source")


def with_own_columns(stage: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """Apply a stage that adds columns, and return those of ``docs`` only, whatever their names."""
    names = [c if c in NEEDED else f"_column_{i}" for i, c in enumerate(docs.columns)]
    return stage(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity chain, fitted on the labelled ones, lets pass."""
    labels = read_table(spark, tables_dir, "labels")
    return with_own_columns(lambda d: toxicity.with_toxicity(d, d, labels).where(F.col("p_toxic") < toxicity.TOXIC), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a phrase of the benchmark."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return with_own_columns(lambda d: decontamination.find_benchmark_text(d, benchmark).where("n_hit = 0"), docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return with_own_columns(lambda d: mixing.take_copies(mixing.mix_sources(d)), docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in random order, with their shard and their slot in it."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents table through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

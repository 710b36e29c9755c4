"""Staged tables, size-checked broadcasts and column names shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.session import work_root

# Largest table, in bytes of its values, that is sent whole to every executor.
# Tables beyond it are joined by shuffling both sides.
BROADCAST_BYTES = 32 << 20

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage, so later steps neither repeat the work nor depend on the
    executors that did it.
    """
    path = f"{work_root(df.sparkSession)}/corpus/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of a staged table when its values take at most ``limit`` bytes."""
    size = table.select(F.sum(F.octet_length(F.to_json(F.struct("*"))) + 16)).first()[0] or 0
    return F.broadcast(table) if size <= limit else table


def free_name(columns: Iterable[str], base: str) -> str:
    """``base``, lengthened until no column has that name in any case."""
    taken = {c.lower() for c in columns}
    while base.lower() in taken:
        base += "_"
    return base


def word_count(text: Column) -> Column:
    """Number of words of a text; none for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")

"""Shared building blocks for the account-feed jobs: sources, orderings, work areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.types import FEED_FIELDS
from stowage.session import Workspace
from stowage.sources import delimited, json_lines
from stowage.sources.landing import Landing

# Columns that order change rows from oldest to latest: files missing from
# the listing first, then business date, arrival time, file id, line number.
FILE_ORDER = ("_listed", "file_date", "landed_at", "file_id", "line_no")

CORE_PREFIX = "/data/landing/acct/core/"
UPDATE_KEY = "acct_id"
PARTITIONS = ("status", "region")


def landing(spark: SparkSession, tables_dir: str) -> Landing:
    return Landing(spark, tables_dir)


def typed_changes(L: Landing, mode: str = "classic") -> DataFrame:
    """scan_typed rows of every delimited file (file_id and line_no kept)."""
    return delimited.scan_typed(L.text_lines, L.landed_files, mode)


def change_rows(L: Landing) -> DataFrame:
    """The typed change set as a merge source: the 14 fields only."""
    return typed_changes(L).select(*FEED_FIELDS)


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet under the run's shared folder and read it back.

    Used where a parsed change set feeds several joins: each later scan reads
    compact columns instead of re-parsing text, and the lineage is cut, so a
    lost executor recomputes from the staged files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def staged_change_rows(L: Landing, ws: Workspace) -> DataFrame:
    return staged(change_rows(L), ws.dir("typed_changes"))


def json_changes(spark: SparkSession, L: Landing) -> DataFrame:
    return json_lines.scan_json_by_example(spark, L.json_lines)


def with_file_order(rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Attach the ordering columns of each row's file."""
    listing = landed_files.select("file_id", "file_date", "landed_at", F.lit(1).alias("_listed"))
    return rows.join(listing, "file_id", "left").withColumn(
        "_listed", F.coalesce(F.col("_listed"), F.lit(0))
    )


def first_deliveries(landed_files: DataFrame, file_ids: DataFrame) -> DataFrame:
    """file_ids that are the first delivery of their path.

    A path's first delivery has the earliest arrival (then the smaller
    file_id); a file missing from the listing is its own path.  Computed with
    one aggregate per path, no window over a path's deliveries.
    """
    firsts = landed_files.groupBy("path").agg(
        F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("file_id")
    )
    unlisted = file_ids.join(landed_files.select("file_id"), "file_id", "left_anti")
    return firsts.select("file_id").unionByName(unlisted.select("file_id")).distinct()


def stored_table(spark: SparkSession, L: Landing, ws: Workspace, name: str, partition_by=()) -> str:
    """Copy ``account_master`` into a catalog ORC table of the run's workspace."""
    from stowage.sinks.tables import create_from

    table = ws.table(name)
    create_from(L.account_master, table, partition_by)
    return table

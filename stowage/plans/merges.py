"""Merge jobs: the stored table against the delimited change set."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.types import FEED_FIELDS
from stowage.operators import merge
from stowage.plans.feed import FILE_ORDER, UPDATE_KEY, landing, staged, staged_change_rows, typed_changes, with_file_order
from stowage.session import Workspace


def join_full_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and incoming rows paired on acct_id, both sides' key, balance, status, region."""
    L = landing(spark, tables_dir)
    changes = staged_change_rows(L, Workspace(spark, "join_full_outer"))
    pairs = merge.pair_by_key(L.account_master, changes, UPDATE_KEY)
    cols = ["acct_id", "balance", "status", "region"]
    return pairs.select(*[F.col(p + c) for c in cols for p in ("t_", "s_")])


def merge_coalesce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell-wise upsert of the change rows into the stored rows."""
    L = landing(spark, tables_dir)
    changes = staged_change_rows(L, Workspace(spark, "merge_coalesce"))
    return merge.merge_coalesce(L.account_master, changes, UPDATE_KEY)


def ordered_changes(L) -> DataFrame:
    """Typed change rows with their files' ordering columns."""
    return with_file_order(typed_changes(L), L.landed_files)


def merge_latest_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert where, per key and column, the latest non-NULL incoming value wins."""
    L = landing(spark, tables_dir)
    changes = staged(ordered_changes(L), Workspace(spark, "merge_latest_wins").dir("ordered_changes"))
    return merge.merge_latest(L.account_master, changes, UPDATE_KEY, FILE_ORDER).select(*FEED_FIELDS)


def build_account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of every account in the change files: the values that upserts overwrite."""
    columns = [f for f in FEED_FIELDS if f != UPDATE_KEY]
    return merge.dated_versions(ordered_changes(landing(spark, tables_dir)), UPDATE_KEY, "file_date", FILE_ORDER, columns)


def replay_change_files(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Backfill the delimited change files one per step; audit rows and keys after each step.

    A backfill that stopped goes on at its first unapplied file when called
    again with its ``run_id``.
    """
    from stowage.operators.ordering import number_rows
    from stowage.session import Workspace
    from stowage.sinks import replay, tables

    L = landing(spark, tables_dir)
    ws = Workspace(spark, "replay_change_files", run_id)
    attempt = ws.dir(f"attempt-{uuid.uuid4().hex[:12]}")
    files = with_file_order(L.text_lines.select("file_id").distinct(), L.landed_files)
    steps_path = f"{attempt}/steps"
    number_rows(files, ["_listed", "file_date", "landed_at", "file_id"], replay.STEP).write.parquet(steps_path)
    steps = spark.read.parquet(steps_path)
    log_table = ws.table("change_log")
    # Parse the change files once; each step then reads its own file's rows.
    changes = staged(ordered_changes(L).sortWithinPartitions("file_id", "line_no"), f"{attempt}/ordered_changes")
    replay.commit_files(spark, changes, steps, log_table)
    log = spark.table(log_table)
    table = ws.table("accounts")
    if not tables.table_exists(spark, table):
        tables.create_from(replay.replayed_table(L.account_master, log, UPDATE_KEY, FILE_ORDER), table)
    return replay.replay_audit(L.account_master, log, steps, UPDATE_KEY)

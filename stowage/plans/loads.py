"""Writing jobs: appends, replaces, partitioned writes and upserts into catalog tables.

Each job writes a real table in a fresh workspace (its own database and
folders under the shared work root) and returns the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.types import FEED_FIELDS
from stowage.operators import quality
from stowage.operators.columns import resolve_stamps, stamp
from stowage.operators.merge import merge_latest, one_row_per_key
from stowage.plans import jobs
from stowage.plans.feed import (
    FILE_ORDER,
    PARTITIONS,
    UPDATE_KEY,
    change_rows,
    json_changes,
    landing,
    staged,
    staged_change_rows,
    stored_table,
    typed_changes,
    with_file_order,
)
from stowage.plans.merges import ordered_changes
from stowage.plans.runs import run_clock, run_with_variable
from stowage.plans.specs import validate_runs
from stowage.session import Workspace
from stowage.sinks import tables, upsert
from stowage.sources.json_lines import ACCOUNT_SAMPLE, parse_json_lines, schema_from_example

JSON_TABLE_ORDER = ("acct_id", "holder", "balance", "active", "status", "region", "updated", "geo", "tags")


def sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the typed change rows to an existing unpartitioned copy of the stored table."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "sink_append")
    table = stored_table(spark, L, ws, "accounts")
    tables.append(change_rows(L), table)
    return spark.table(table)


def sink_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace an unpartitioned table's rows with the change rows, staged first."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "sink_overwrite")
    table = stored_table(spark, L, ws, "accounts")
    tables.replace_contents(change_rows(L), table, ws.dir("versions"))
    return spark.table(table)


def sink_create_orc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a new ORC table from the JSON rows, nested columns kept."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "sink_create_orc")
    table = ws.table("profiles")
    tables.create_from(json_changes(spark, L).drop("file_id", "line_no"), table, fmt="orc")
    return spark.table(table)


def sink_partition_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rows written into a new table partitioned by status."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "sink_partition_single")
    table = ws.table("accounts")
    tables.create_table(spark, table, L.account_master.schema, ["status"])
    tables.append(L.account_master, table)
    return spark.table(table).select(*FEED_FIELDS)


def sink_partition_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rows written into a new table partitioned by status, then region."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "sink_partition_multi")
    table = ws.table("accounts")
    tables.create_table(spark, table, L.account_master.schema, list(PARTITIONS))
    tables.append(L.account_master, table)
    return spark.table(table).select(*FEED_FIELDS)


def sink_partition_stamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change rows appended into the one partition named by three stamps."""
    L = landing(spark, tables_dir)
    run_time, env = run_with_variable(L.load_runs, "REGION")
    resolved = resolve_stamps([["batch", "daily"], ["load_day", "D{yyyyMMdd}"], ["origin", "E{REGION}"]], run_time, env)
    rows = stamp(change_rows(L), resolved)
    ws = Workspace(spark, "sink_partition_stamped")
    table = ws.table("accounts")
    tables.create_table(spark, table, rows.schema, ["batch", "load_day", "origin"])
    tables.append(rows, table)
    return spark.table(table)


def sink_dynamic_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace only the status partitions that receive rows (here: status exactly C)."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "sink_dynamic_overwrite")
    table = stored_table(spark, L, ws, "accounts", ["status"])
    incoming = change_rows(L).where(F.col("status") == "C")
    tables.overwrite_partitions(incoming, table)
    return spark.table(table).select(*FEED_FIELDS)


def ingest_delimited_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delimited file into a new ORC table (created on first append)."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "ingest_delimited_append")
    table = ws.table("acct_landing")
    tables.append(change_rows(L), table)
    return spark.table(table)


def ingest_delimited_partitioned_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delimited file into a new table partitioned by status, then region."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "ingest_delimited_partitioned_append")
    table = ws.table("acct_landing")
    tables.append(change_rows(L), table, partition_by=list(PARTITIONS))
    return spark.table(table).select(*FEED_FIELDS)


def ingest_json_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the JSON documents into a table whose columns are in another order."""
    L = landing(spark, tables_dir)
    rows = json_changes(spark, L).drop("file_id", "line_no")
    ws = Workspace(spark, "ingest_json_append")
    table = ws.table("profile_landing")
    tables.create_table(spark, table, rows.select(*JSON_TABLE_ORDER).schema)
    tables.append(rows, table)
    return spark.table(table)


def ingest_delimited_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the typed change rows into the unpartitioned stored table, staged first."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "ingest_delimited_upsert")
    table = stored_table(spark, L, ws, "accounts")
    upsert.upsert(spark, table, staged_change_rows(L, ws), UPDATE_KEY, ws.dir("upserts"))
    return spark.table(table)


def ingest_json_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the JSON documents into the unpartitioned stored table."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "ingest_json_upsert")
    table = stored_table(spark, L, ws, "accounts")
    changes = staged(json_changes(spark, L).drop("file_id", "line_no"), ws.dir("json_changes"))
    upsert.upsert(spark, table, changes, UPDATE_KEY, ws.dir("upserts"))
    return spark.table(table)


def ingest_partitioned_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the typed change rows into the stored table partitioned by status, region."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "ingest_partitioned_upsert")
    table = stored_table(spark, L, ws, "accounts", PARTITIONS)
    upsert.upsert(spark, table, staged_change_rows(L, ws), UPDATE_KEY, ws.dir("upserts"))
    return spark.table(table).select(*FEED_FIELDS)


def ingest_json_partitioned_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the JSON documents into the partitioned stored table; rows may move."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "ingest_json_partitioned_upsert")
    table = stored_table(spark, L, ws, "accounts", PARTITIONS)
    changes = staged(json_changes(spark, L).drop("file_id", "line_no"), ws.dir("json_changes"))
    upsert.upsert(spark, table, changes, UPDATE_KEY, ws.dir("upserts"))
    return spark.table(table).select(*FEED_FIELDS)


def ingest_stamped_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp change rows with the run date, then merge into a table partitioned by load_day."""
    L = landing(spark, tables_dir)
    run_time, env = run_clock(L.load_runs, 1)
    ws = Workspace(spark, "ingest_stamped_upsert")
    incoming = stamp(staged_change_rows(L, ws), resolve_stamps([["load_day", "D{yyyyMMdd}"]], run_time, env))
    table = ws.table("accounts")
    stored = stamp(L.account_master, [("load_day", "20231231")])
    tables.create_from(stored, table, ["load_day"])
    upsert.upsert(spark, table, incoming, UPDATE_KEY, ws.dir("upserts"))
    return spark.table(table)


def resume_partitioned_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A partitioned upsert stopped after rewriting partitions, before its drops, then resumed."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "resume_partitioned_upsert")
    table = stored_table(spark, L, ws, "accounts", PARTITIONS)
    journal = ws.dir("upserts")
    changes = staged_change_rows(L, ws)
    upsert.upsert(spark, table, changes, UPDATE_KEY, journal, run_id="load-1", until=upsert.WRITTEN)
    # The restart passes the same run id: staged rows are reused, nothing is merged twice.
    upsert.upsert(spark, table, changes, UPDATE_KEY, journal, run_id="load-1")
    upsert.upsert(spark, table, changes, UPDATE_KEY, journal, run_id="load-1")
    return spark.table(table).select(*FEED_FIELDS)


def upsert_latest_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each account's latest values into the stored table partitioned by status, region."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "upsert_latest_partitioned")
    table = stored_table(spark, L, ws, "accounts", PARTITIONS)
    changes = staged(ordered_changes(L), ws.dir("ordered_changes"))
    latest = staged(one_row_per_key(changes, UPDATE_KEY, FILE_ORDER, FEED_FIELDS), ws.dir("latest_changes"))
    upsert.upsert(spark, table, latest, UPDATE_KEY, ws.dir("upserts"))
    return spark.table(table)


def ingest_clean_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the clean lines of both feeds in one business order; the others go to quarantine tables."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "ingest_clean_feeds")
    table = stored_table(spark, L, ws, "accounts")
    rejected = {
        "rejected_delimited": quality.quarantine_delimited(quality.classified_lines(L.text_lines, L.landed_files)),
        "rejected_json": quality.quarantine_json(L.json_lines),
    }
    for name, lines in rejected.items():
        tables.create_from(lines, ws.table(name))

    def clean(rows: DataFrame, name: str) -> DataFrame:
        kept = rows.join(spark.table(ws.table(name)).select("file_id", "line_no").distinct(), ["file_id", "line_no"], "left_anti")
        return kept.select("file_id", "line_no", "position", *[c for c in FEED_FIELDS if c in rows.columns])

    delimited = clean(typed_changes(L).withColumn("position", F.lit(0)), "rejected_delimited")
    # Documents without a key are rejected, so lines stored twice can't insert twice.
    documents = clean(parse_json_lines(L.json_lines, schema_from_example(spark, ACCOUNT_SAMPLE), "position"), "rejected_json")
    rows = with_file_order(delimited.unionByName(documents, allowMissingColumns=True), L.landed_files)
    changes = staged(rows, ws.dir("clean_changes"))
    merged = merge_latest(spark.table(table), changes, UPDATE_KEY, [*FILE_ORDER, "position"])
    tables.replace_contents(merged, table, ws.dir("versions"))
    return spark.table(table)


def repair_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave one row for each account in a stored table that holds some more than once."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "repair_duplicate_keys")
    table = stored_table(spark, L, ws, "accounts")
    repaired = one_row_per_key(spark.table(table), UPDATE_KEY, ["updated"], FEED_FIELDS)
    tables.replace_contents(repaired, table, ws.dir("versions"))
    return spark.table(table)


def ingest_from_spec(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """The table that one run of the run log loads, by its job description alone.

    ``run_id`` names the run; otherwise it is the first one without faults.  An
    update merges into a copy of the stored accounts.
    """
    L = landing(spark, tables_dir)
    if run_id is None:
        run_id = validate_runs(L.load_runs, L.load_jobs, L.landed_files).where("error IS NULL").agg(F.min("run_id")).first()[0]
    run_time, env = run_clock(L.load_runs, run_id)
    spec = L.load_jobs.join(L.load_runs.where(F.col("run_id") == run_id), "job_id", "left_semi").first().spec
    job = jobs.parse_job(spec, env)
    ws = Workspace(spark, "ingest_from_spec")
    table = ws.table(jobs.safe_name(job.table))
    if job.is_update:
        # Stored rows have no stamps yet; those that the run touches get them.
        unstamped = {name: F.lit(None).cast("string") for name, _ in job.stamps if name not in L.account_master.columns}
        partition_by = [p for p in job.partition if p in L.account_master.columns] or [name for name, _ in job.stamps]
        tables.create_from(L.account_master.withColumns(unstamped), table, partition_by)
    jobs.run_job(spark, job, L, run_time, env, ws.dir("journal"), lambda _: table)
    return spark.table(table)


# DuckDB statements stating these results independently (tables as views).
STORED_ROWS_SQL = "SELECT * FROM account_master"

STORED_ROWS_NESTED_PARTITIONS_SQL = """
SELECT acct_id, branch, tier, risk, balance, rate, score, flags, holder, opened, updated, active,
       status, NULLIF(region, '') AS region
FROM account_master
"""

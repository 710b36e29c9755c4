"""Questions about accounts over time and across deliveries, answered from the change files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.types import FEED_FIELDS
from stowage.operators import dependencies, drift, intervals, quality, similar, totals
from stowage.operators.merge import merge_latest
from stowage.operators.ordering import number_rows
from stowage.plans.feed import FILE_ORDER, PARTITIONS, UPDATE_KEY, change_rows, json_changes, landing, staged, typed_changes, with_file_order
from stowage.plans.merges import build_account_history, merge_latest_wins, ordered_changes
from stowage.session import Workspace
from stowage.sinks import clustering, tables
from stowage.sources import delimited

HISTORY_ONLY = ("valid_from", "branch", "tier", "risk", "rate", "score", "flags", "opened")
# A real time, down to the second, as documents write it.
DOCUMENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"
BALANCE = "balance"
DRIFT_FIELDS = ("balance", "rate", "score")
LOOKUPS = ("acct_id", "branch", "opened")


def enrich_documents_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON documents with the account values that held on the day they were updated."""
    documents = json_changes(spark, landing(spark, tables_dir)).select("file_id", "line_no", UPDATE_KEY, "updated")
    real = F.col("updated").rlike(DOCUMENT_TIME) & F.try_to_timestamp(F.substring("updated", 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
    dated = documents.withColumn("day", F.when(real, F.substring("updated", 1, 10)).try_cast("date"))
    return intervals.as_of_join(dated, build_account_history(spark, tables_dir), UPDATE_KEY, "day", HISTORY_ONLY).drop("day")


def overlapping_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts of one holder that were active at the same time, and when."""
    history = build_account_history(spark, tables_dir).select(UPDATE_KEY, "valid_from", "valid_to", "active", "holder")
    holder = F.nullif(F.lower(F.trim("holder")), F.lit(""))
    periods = intervals.merged_periods(history, UPDATE_KEY, F.when(F.col("active"), holder), "holder")
    # Read twice by the join: parse the change files once.
    periods = staged(periods, Workspace(spark, "overlapping_accounts").dir("periods"))
    return intervals.overlapping_pairs(periods, UPDATE_KEY, "holder")


def maintain_partition_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and balances of each partition at first and after every load that changed them, kept in a table."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "maintain_partition_totals")
    changes = staged(ordered_changes(L).select(*FILE_ORDER, UPDATE_KEY, *PARTITIONS, BALANCE), ws.dir("changes"))
    files = number_rows(changes_files(L), ["_listed", "file_date", "landed_at", "file_id"], "step")
    loads = staged(files.select("file_id", F.col("step").cast("int").alias("step")), ws.dir("loads"))
    deltas = totals.load_deltas(L.account_master, changes.join(loads, "file_id"), UPDATE_KEY, FILE_ORDER, PARTITIONS, BALANCE, "step")
    after = totals.totals_after_loads(L.account_master, deltas, PARTITIONS, BALANCE, "step").join(loads, "step", "left")
    table = ws.table("partition_totals")
    tables.create_from(after.select("step", "file_id", *PARTITIONS, "n_rows", "n_summed", BALANCE), table)
    return spark.table(table)


def changes_files(L) -> DataFrame:
    """Delivered files that have lines, with their place in business order."""
    return with_file_order(L.text_lines.select("file_id").distinct(), L.landed_files)


def largest_delivery(L) -> int | None:
    """The file with the most lines, the first of them if several have as many."""
    best = L.text_lines.groupBy("file_id").count().orderBy(F.desc("count"), "file_id").first()
    return best and best.file_id


def retract_delivery(spark: SparkSession, tables_dir: str, file_id: int | None = None) -> DataFrame:
    """The loaded table after one delivery (by default the largest) is taken back.

    Only accounts that the delivery mentions are merged again, from the stored
    rows and all other deliveries.  The result is staged before the table changes.
    """
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "retract_delivery")
    table = ws.table("accounts")
    changes = staged(ordered_changes(L), ws.dir("ordered_changes"))
    tables.create_from(merge_latest(L.account_master, changes, UPDATE_KEY, FILE_ORDER), table)
    bad = F.col("file_id") == F.lit(largest_delivery(L) if file_id is None else file_id)
    mentioned = staged(changes.where(bad).select(UPDATE_KEY).distinct(), ws.dir("mentioned"))
    keys = mentioned.where(F.col(UPDATE_KEY).isNotNull())

    def affected(rows: DataFrame) -> DataFrame:
        return rows.join(keys, UPDATE_KEY, "left_semi").unionByName(rows.where(F.col(UPDATE_KEY).isNull()))

    again = merge_latest(affected(L.account_master), affected(changes.where(~bad)), UPDATE_KEY, FILE_ORDER)
    others = spark.table(table).where(F.col(UPDATE_KEY).isNotNull()).join(keys, UPDATE_KEY, "left_anti")
    tables.replace_contents(others.unionByName(again), table, ws.dir("versions"))
    return spark.table(table).select(*FEED_FIELDS)


def similar_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of either format that largely carry the same accounts, found by stored sketches."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "similar_deliveries")
    accounts = typed_changes(L).select("file_id", UPDATE_KEY).unionByName(json_changes(spark, L).select("file_id", UPDATE_KEY))
    table = ws.table("account_sketches")
    tables.create_from(similar.set_sketches(accounts, "file_id", UPDATE_KEY), table)
    sketches = spark.table(table)
    return similar.similar_sets(sketches, sketches, "file_id")


def near_holder_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holder names that differ by a typo, with the number of accounts behind each."""
    loaded = merge_latest_wins(spark, tables_dir).select(UPDATE_KEY, "holder")
    name = F.nullif(F.regexp_replace(F.trim(F.lower("holder")), " +", " "), F.lit(""))
    named = loaded.select(UPDATE_KEY, name.alias("name")).where("name is not null")
    counts = staged(named.groupBy("name").agg(F.count_distinct(UPDATE_KEY).alias("n")), Workspace(spark, "near_holder_names").dir("names"))
    pairs = similar.near_names(counts, "name")
    for i in (1, 2):
        pairs = pairs.join(counts.toDF(f"name_{i}", f"n_accounts_{i}"), f"name_{i}")
    return pairs.select("name_1", "name_2", "n_edits", "n_accounts_1", "n_accounts_2")


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose balances, rates or scores lie unusually high or low against all earlier days."""
    L = landing(spark, tables_dir)
    ws = Workspace(spark, "delivery_drift")
    fields = ", ".join(f"'{f}', double({f})" for f in DRIFT_FIELDS)
    values = typed_changes(L).selectExpr("file_id", f"stack({len(DRIFT_FIELDS)}, {fields}) as (field, value)")
    table = ws.table("value_sketches")
    tables.create_from(drift.value_sketches(values), table)
    dated = spark.table(table).join(L.landed_files.select("file_id", "file_date"), "file_id", "left")
    return drift.shifted_files(dated, "file_date")


def cluster_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appended account table laid out for lookups by account, branch or opening date, and the files that these open."""
    ws = Workspace(spark, "cluster_table")
    table = ws.table("acct_landing")
    tables.append(change_rows(landing(spark, tables_dir)), table)
    clustering.cluster(spark, table, LOOKUPS, ws.dir("versions"))
    return clustering.files_read(spark, table, LOOKUPS)


def propose_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each source and field, the narrowest declared type that nearly all delivered tokens fit."""
    L = landing(spark, tables_dir)
    source = F.regexp_extract("path", r"(?s)^.*?/acct/([^/]*)/", 1)
    sources = L.landed_files.select("file_id", F.nullif(source, F.lit("")).alias("source"))
    tokens = delimited.scan_delimited(L.text_lines, L.landed_files).join(sources, "file_id", "left")
    return quality.fitting_types(tokens, ["source"], FEED_FIELDS)


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the stored table that determine others; rows that break a rule go to a side table."""
    ws = Workspace(spark, "column_dependencies")
    stored = landing(spark, tables_dir).account_master.select(*FEED_FIELDS)
    found = dependencies.column_rules(stored)
    tables.create_from(dependencies.breaking_rows(stored, [(x, a) for x, a, breaking, _ in found if breaking]), ws.table("breaking_rows"))
    rows = [(",".join(FEED_FIELDS[c] for c in x), FEED_FIELDS[a], *counts) for x, a, *counts in found]
    return spark.createDataFrame(rows, "determinant string, dependent string, n_breaking bigint, n_repeated bigint")

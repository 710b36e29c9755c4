"""Audit and monitoring jobs over the landing area and the upsert it feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.functions.types import FEED_FIELDS
from stowage.operators import audit, profile, quality
from stowage.plans.feed import PARTITIONS, UPDATE_KEY, change_rows, landing, staged, staged_change_rows, typed_changes
from stowage.session import Workspace
from stowage.plans import specs
from stowage.sources.json_lines import ACCOUNT_JSON_SCHEMA


def _quarantined(spark: SparkSession, rejected: DataFrame, name: str) -> DataFrame:
    """``rejected`` kept as a table of its own, read back from there."""
    table = Workspace(spark, name).table("quarantine")
    rejected.write.format("orc").saveAsTable(table)
    return spark.table(table)


def quarantine_delimited_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table of delimited records a permissive load damages: reason, first bad field, raw text."""
    L = landing(spark, tables_dir)
    rejected = quality.quarantine_delimited(quality.classified_lines(L.text_lines, L.landed_files))
    return _quarantined(spark, rejected, "delimited_rows")


def quarantine_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table of JSON lines that cannot load cleanly under the sample schema."""
    return _quarantined(spark, quality.quarantine_json(landing(spark, tables_dir).json_lines), "json_lines")


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delimited file: every physical line accounted for."""
    L = landing(spark, tables_dir)
    return quality.reconcile_files(quality.classified_lines(L.text_lines, L.landed_files))


def header_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file header compared with the declared field names."""
    L = landing(spark, tables_dir)
    return quality.header_mismatches(L.text_lines, L.landed_files)


def cast_failures_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared field: present tokens and how many the typed load nulled."""
    L = landing(spark, tables_dir)
    return quality.cast_failures(L.text_lines, L.landed_files)


def json_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys the JSON documents carry, against the sample's."""
    return quality.json_key_counts(landing(spark, tables_dir).json_lines, ACCOUNT_JSON_SCHEMA.fieldNames())


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update keys repeated on either side and the rows each yields in the upsert."""
    L = landing(spark, tables_dir)
    return audit.duplicate_keys(L.account_master, change_rows(L), UPDATE_KEY)


def upsert_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert result rows by outcome and partition move."""
    L = landing(spark, tables_dir)
    return audit.upsert_outcomes(L.account_master, staged_change_rows(L, Workspace(spark, "upsert_change_summary")), UPDATE_KEY, PARTITIONS)


def changed_cells_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: cells the upsert changes and stored values kept over incoming NULLs."""
    L = landing(spark, tables_dir)
    return audit.changed_cells(L.account_master, staged_change_rows(L, Workspace(spark, "changed_cells_by_column")), UPDATE_KEY)


def partition_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (status, region): rows before and after the upsert, touched or not."""
    L = landing(spark, tables_dir)
    return audit.partition_changes(L.account_master, staged_change_rows(L, Workspace(spark, "partition_changes")), UPDATE_KEY, PARTITIONS)


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths delivered more than once and whether the copies are identical."""
    L = landing(spark, tables_dir)
    lines = L.text_lines.select("file_id", "line_no", "line").unionByName(
        L.json_lines.select("file_id", "line_no", "line")
    )
    return audit.redelivered(L.landed_files, lines)


def profile_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field of the typed load: rows, NULLs and (approximate) distinct values."""
    L = landing(spark, tables_dir)
    typed = staged(typed_changes(L), Workspace(spark, "profile_columns_approx").dir("typed"))
    return profile.profile_columns(typed, FEED_FIELDS)


def approx_distinct_keys_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition of the upserted table: rows and (approximate) distinct keys."""
    from pyspark.sql import functions as F

    from stowage.operators.merge import merge_coalesce

    L = landing(spark, tables_dir)
    merged = merge_coalesce(L.account_master, staged_change_rows(L, Workspace(spark, "approx_distinct_keys_by_partition")), UPDATE_KEY).withColumn(
        "region", F.nullif(F.col("region"), F.lit(""))
    )
    return profile.distinct_keys_by_group(merged, list(PARTITIONS), UPDATE_KEY)


def approx_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update keys holding a large share of the change set."""
    return profile.hot_keys(change_rows(landing(spark, tables_dir)), UPDATE_KEY)


def glob_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files each job description's pattern selects."""
    L = landing(spark, tables_dir)
    return specs.glob_matches(L.load_jobs, L.landed_files)


def declared_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed schema of each delimited job's declared fields."""
    return specs.declared_schemas(landing(spark, tables_dir).load_jobs)


def example_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read schema each JSON job's sample document yields."""
    return specs.example_schemas(landing(spark, tables_dir).load_jobs)


def validate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First fault of each run, or NULL when it can load."""
    L = landing(spark, tables_dir)
    return specs.validate_runs(L.load_runs, L.load_jobs, L.landed_files)


def file_load_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tables the runs load each landed file into: finds files never read or appended twice."""
    L = landing(spark, tables_dir)
    return specs.load_coverage(L.load_runs, L.load_jobs, L.landed_files)


def resolve_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of every stamp entry of every runnable run."""
    L = landing(spark, tables_dir)
    return specs.resolve_stamps(L.load_runs, L.load_jobs, L.landed_files)


# DuckDB statements stating these results independently (tables as views).
REDELIVERED_PATHS_SQL = """
WITH d AS (
    SELECT path, file_id, landed_at FROM landed_files
    WHERE path IN (SELECT path FROM landed_files GROUP BY path HAVING count(*) > 1)),
nd AS (SELECT path, count(*) AS n_deliveries FROM d GROUP BY path),
l AS (SELECT file_id, line_no, line FROM text_lines UNION ALL SELECT file_id, line_no, line FROM json_lines),
c AS (SELECT d.path, l.line_no, l.line, d.file_id, count(*) AS n FROM d JOIN l USING (file_id) GROUP BY ALL),
bad AS (
    SELECT DISTINCT c.path FROM c JOIN nd USING (path)
    GROUP BY c.path, c.line_no, c.line, nd.n_deliveries
    HAVING count(*) <> nd.n_deliveries OR min(n) <> max(n))
SELECT d.path, count(*) AS n_deliveries,
       first(d.file_id ORDER BY d.landed_at, d.file_id) AS first_file_id,
       first(d.file_id ORDER BY d.landed_at DESC, d.file_id DESC) AS last_file_id,
       d.path NOT IN (SELECT path FROM bad) AS same_lines
FROM d GROUP BY d.path
"""

HEADER_AGAINST_FIELDS_SQL = """
WITH h AS (
    SELECT t.file_id, regexp_replace(t.line, '\\r$', '') AS header, f.delimiter
    FROM text_lines t JOIN landed_files f USING (file_id)
    WHERE f.has_header AND t.line_no = 1),
s AS (
    SELECT file_id, header,
           string_split(header, delimiter) AS toks,
           ['acct_id','branch','tier','risk','balance','rate','score','flags',
            'holder','opened','updated','active','status','region'] AS names
    FROM h),
m AS (
    SELECT file_id, header, len(toks) AS n,
           list_position(list_transform(range(1, 15), lambda i: lower(toks[i]) IS NOT DISTINCT FROM names[i]), false) AS pos
    FROM s)
SELECT file_id, header,
       (pos IS NULL AND n = 14) AS matches,
       CAST(CASE WHEN pos IS NOT NULL THEN pos WHEN n <> 14 THEN 15 END AS INTEGER) AS first_mismatch
FROM m
"""

TOP_LEVEL_KEYS_SQL = """
WITH v AS (SELECT line FROM json_lines WHERE trim(line, ' \t\r\n') <> '' AND json_valid(line)),
o AS (
    SELECT line AS obj FROM v WHERE json_type(line) = 'OBJECT'
    UNION ALL
    SELECT e AS obj FROM (SELECT unnest(CAST(json_extract(line, '$[*]') AS JSON[])) AS e FROM v
                          WHERE json_type(line) = 'ARRAY') WHERE json_type(e) = 'OBJECT'),
k AS (SELECT unnest(list_distinct(json_keys(obj))) AS key FROM o)
SELECT key, count(*) AS n_objects,
       key IN ('acct_id','active','balance','geo','holder','region','status','tags','updated') AS in_sample
FROM k GROUP BY key
"""

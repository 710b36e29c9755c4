"""Column jobs on the stored table: positional ordering and stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.operators.columns import partitions_last, resolve_stamps, stamp
from stowage.plans.feed import landing
from stowage.plans.runs import run_clock, run_with_variable


def project_partitions_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows with the partition list [region, status] moved last, in that order."""
    return partitions_last(landing(spark, tables_dir).account_master, ["region", "status"])


def stamp_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows stamped [batch, daily]."""
    L = landing(spark, tables_dir)
    return stamp(L.account_master, resolve_stamps([["batch", "daily"]], None, {}))


def stamp_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows stamped with run 1's clock as yyyyMMdd and yyyy-MM-dd HH (one clock read)."""
    L = landing(spark, tables_dir)
    run_time, env = run_clock(L.load_runs, 1)
    entries = [["load_day", "D{yyyyMMdd}"], ["load_hour", "D{yyyy-MM-dd HH}"]]
    return stamp(L.account_master, resolve_stamps(entries, run_time, env))


def stamp_env(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows stamped [origin, E{REGION}] from the first run that sets REGION."""
    L = landing(spark, tables_dir)
    run_time, env = run_with_variable(L.load_runs, "REGION")
    return stamp(L.account_master, resolve_stamps([["origin", "E{REGION}"]], run_time, env))


# DuckDB statements stating these results independently (tables as views).
PARTITIONS_LAST_SQL = """
SELECT acct_id, branch, tier, risk, balance, rate, score, flags, holder, opened, updated, active, region, status
FROM account_master
"""

LITERAL_STAMP_SQL = "SELECT *, 'daily' AS batch FROM account_master"

RUN_DATE_STAMPS_SQL = """
SELECT a.*, strftime(timezone('UTC', r.run_time), '%Y%m%d') AS load_day,
       strftime(timezone('UTC', r.run_time), '%Y-%m-%d %H') AS load_hour
FROM account_master a, (SELECT run_time FROM load_runs WHERE run_id = 1) r
"""

ENV_STAMP_SQL = """
SELECT a.*, r.origin
FROM account_master a,
     (SELECT e.value AS origin
      FROM (SELECT run_id, unnest(env) AS e FROM load_runs)
      WHERE e.name = 'REGION' ORDER BY run_id LIMIT 1) r
"""

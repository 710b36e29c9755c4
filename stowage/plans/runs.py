"""A run's clock and environment, read once per run from the run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _clock_and_env(row) -> tuple[dt.datetime, dict[str, str]]:
    when = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(row["_micros"]))
    env = {e["name"]: e["value"] for e in (row["env"] or [])}
    return when, env


def run_clock(load_runs: DataFrame, run_id: int) -> tuple[dt.datetime, dict[str, str]]:
    """(UTC run time, environment) of one run."""
    row = load_runs.where(F.col("run_id") == run_id).select(
        F.unix_micros("run_time").alias("_micros"), "env"
    ).first()
    if row is None:
        raise KeyError(f"no run {run_id}")
    return _clock_and_env(row)


def run_with_variable(load_runs: DataFrame, name: str) -> tuple[dt.datetime, dict[str, str]]:
    """The run with the smallest run_id whose environment holds ``name`` (exact case)."""
    row = (
        load_runs.where(F.exists("env", lambda e: e["name"] == F.lit(name)))
        .select("run_id", F.unix_micros("run_time").alias("_micros"), "env")
        .orderBy("run_id")
        .first()
    )
    if row is None:
        raise KeyError(f"no run sets {name}")
    return _clock_and_env(row)

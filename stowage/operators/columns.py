"""Column-level operators: partition columns last, stamps, conforming to a table schema."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.dates import format_clock

STAMP_DATE = re.compile(r"^D\{(.*)\}$", re.DOTALL)
STAMP_ENV = re.compile(r"^E\{(.*)\}$", re.DOTALL)


def partitions_last(df: DataFrame, partition_cols: Sequence[str] | str) -> DataFrame:
    """Data columns keep their order; the named partition columns follow in list order."""
    parts = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    data = [c for c in df.columns if c not in parts]
    return df.select(*data, *parts)


class StampError(ValueError):
    """A stamp entry that cannot be resolved: wrong shape or an unset variable."""


def resolve_stamp(value: str, run_time: dt.datetime, env: Mapping[str, str]) -> str:
    """Value a stamp writes: ``D{pattern}`` formats the run clock, ``E{VAR}`` reads
    the run's environment (exact name), anything else is literal text."""
    m = STAMP_DATE.match(value)
    if m:
        return format_clock(run_time, m.group(1))
    m = STAMP_ENV.match(value)
    if m:
        if m.group(1) not in env:
            raise StampError(f"environment variable {m.group(1)!r} is not set")
        return env[m.group(1)]
    return value


def resolve_stamps(
    entries: Sequence[Sequence[str]], run_time: dt.datetime, env: Mapping[str, str]
) -> list[tuple[str, str]]:
    """Resolve every [name, value] entry once, before any data is touched."""
    out = []
    for entry in entries:
        if not isinstance(entry, (list, tuple)) or len(entry) != 2:
            raise StampError(f"stamp entry must have exactly two elements: {entry!r}")
        out.append((str(entry[0]), resolve_stamp(str(entry[1]), run_time, env)))
    return out


def stamp(df: DataFrame, resolved: Sequence[tuple[str, str]]) -> DataFrame:
    """Add constant text columns; a stamp named like an existing column replaces it in place."""
    return df.withColumns({name: F.lit(value).cast("string") for name, value in resolved})


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order, matched by name and cast to its types.

    Columns the DataFrame lacks are NULL; columns the schema lacks are dropped.
    """
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema
        ]
    )

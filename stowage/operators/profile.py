"""Approximate profiles for monitoring a feed at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) in one pass.
Where the estimate is small, a second, bounded pass counts exactly: only
groups whose estimate is below ``EXACT_BELOW`` (with a safety margin) are
de-duplicated, so the exact pass never holds more than a few thousand values
per group.  Hot keys are found with an exact per-key count that is combined
map-side, then filtered against a share threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


RSD = 0.02
EXACT_BELOW = 1000
# Estimates this far below the exact threshold are re-counted exactly.
_RECOUNT_BELOW = int(EXACT_BELOW * 1.5)


def _as_text(col: Column) -> Column:
    return col.cast("string")


def _cells(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """(field, v) per row and field, values as text (NaN is one value)."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), _as_text(F.col(f)).alias("v")) for f in fields])).alias("_p")
    ).select("_p.field", "_p.v")


def profile_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per field: rows, NULLs (exact) and distinct non-NULL values (approximate, exact when small).

    Cells are unpivoted to (field, value) and grouped by field, so each group
    keeps one sketch (a wide aggregate of many sketches generates unwieldy
    code) and every task pre-aggregates its rows.  Fields whose estimate is
    small are then de-duplicated exactly.
    """
    cells = _cells(df, fields)
    summary = {
        r.field: r
        for r in cells.groupBy("field")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("v").isNull()).alias("n_null"),
            F.approx_count_distinct("v", RSD).alias("approx"),
        )
        .collect()
    }
    small = [f for f in fields if f in summary and summary[f].approx < _RECOUNT_BELOW]
    exact: dict[str, int] = {}
    if small:
        counted = (
            cells.where(F.col("field").isin(small) & F.col("v").isNotNull())
            .distinct()
            .groupBy("field")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        exact = {r.field: r.n for r in counted}
    n_rows = df.count() if not summary else next(iter(summary.values())).n_rows
    rows = []
    for f in fields:
        r = summary.get(f)
        n_null = r.n_null if r else 0
        distinct = exact.get(f, 0) if f in small else (r.approx if r else 0)
        rows.append((f, n_rows, n_null, min(distinct, n_rows - n_null)))
    return df.sparkSession.createDataFrame(rows, "field string, n_rows bigint, n_null bigint, n_distinct bigint")


def distinct_keys_by_group(df: DataFrame, groups: Sequence[str], key: str) -> DataFrame:
    """Per group: exact rows and approximate distinct non-NULL keys (exact when small).

    One aggregate gives every group's row count and key sketch; groups whose
    estimate is small are then de-duplicated exactly (map-side combined, so a
    hot key costs one row per task).
    """
    est = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(key, RSD).alias("n_keys"))
    small = est.where(F.col("n_keys") < _RECOUNT_BELOW).select(*[F.col(g).alias("_s_" + g) for g in groups])
    in_small = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col("_s_" + g)) for g in groups])
    exact = (
        df.where(F.col(key).isNotNull()).join(small, in_small, "left_semi").select(*groups, key).distinct()
        .groupBy(*[F.col(g).alias("_e_" + g) for g in groups]).agg(F.count(F.lit(1)).alias("_exact"))
    )
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col("_e_" + g)) for g in groups])
    n_keys = F.when(F.col("n_keys") < _RECOUNT_BELOW, F.coalesce("_exact", F.lit(0))).otherwise(F.col("n_keys"))
    return est.join(exact, same, "left").select(*groups, "n_rows", F.least(n_keys, F.col("n_rows")).cast("bigint").alias("n_keys"))


def hot_keys(df: DataFrame, key: str, min_share: float = 0.0075) -> DataFrame:
    """Keys whose share of all rows (NULL keys counted in the total) is at least ``min_share``."""
    total = df.count()
    if total == 0:
        return df.sparkSession.createDataFrame([], f"{key} bigint, share double")
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        key, (F.col("n") / F.lit(float(total))).alias("share")
    )

"""Keyed merges of incoming rows into stored rows.

``pair_by_key`` is the full outer equi-join of stored (target) and incoming
(source) rows on one key; ``merge_coalesce`` is the cell-wise upsert on top of
it, and ``merge_latest`` the deterministic variant for change sets that repeat
keys.

Skew: a full outer join cannot have its skewed partitions split by adaptive
execution, and one key may hold a large share of a change set.  The pairing is
therefore planned as ``source LEFT JOIN target`` (adaptive execution splits a
hot source partition and replicates the few matching target rows) plus
``target LEFT ANTI JOIN distinct(source keys)`` (the key list is aggregated
map-side, so a hot key is one row).  NULL keys never match and bypass the
joins entirely, so a flood of NULL keys never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.operators.columns import conform

OUTCOME = "_outcome"
MATCHED, KEPT, INSERTED = "matched", "kept", "inserted"


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(prefix + c) for c in df.columns])


def incoming_pairs(
    target: DataFrame, source: DataFrame, key: str, t_prefix: str = "t_", s_prefix: str = "s_"
) -> DataFrame:
    """The rows of :func:`pair_by_key` that hold a source row."""
    src = _prefixed(conform(source, target.schema), s_prefix)
    tgt = _prefixed(target, t_prefix)
    tk, sk = F.col(t_prefix + key), F.col(s_prefix + key)
    with_target = src.where(sk.isNotNull()).join(tgt, sk == tk, "left").withColumn(
        OUTCOME, F.when(tk.isNotNull(), F.lit(MATCHED)).otherwise(F.lit(INSERTED))
    )
    null_keys = src.where(sk.isNull()).withColumn(OUTCOME, F.lit(INSERTED))
    return with_target.unionByName(null_keys, allowMissingColumns=True)


def pair_by_key(
    target: DataFrame, source: DataFrame, key: str, t_prefix: str = "t_", s_prefix: str = "s_"
) -> DataFrame:
    """Full outer equi-join on ``key`` with both sides' columns prefixed.

    Source rows are conformed to the target's schema first (missing columns
    NULL, extra columns dropped).  ``_outcome`` is ``matched`` for a pair,
    ``kept`` for a target row no source row matches, ``inserted`` for a source
    row with no match (NULL keys included).  A key m times in the target and n
    times in the source yields m x n pairs.
    """
    source_keys = conform(source, target.schema).where(F.col(key).isNotNull()).select(F.col(key).alias("_k")).distinct()
    kept = _prefixed(target, t_prefix).join(source_keys, F.col(t_prefix + key) == F.col("_k"), "left_anti")
    return incoming_pairs(target, source, key, t_prefix, s_prefix).unionByName(
        kept.withColumn(OUTCOME, F.lit(KEPT)), allowMissingColumns=True
    )


def coalesce_columns(columns: Sequence[str], t_prefix: str = "t_", s_prefix: str = "s_") -> list[Column]:
    """Each column takes the incoming value unless it is NULL."""
    return [F.coalesce(F.col(s_prefix + c), F.col(t_prefix + c)).alias(c) for c in columns]


def merge_coalesce(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Cell-wise upsert: incoming non-NULL cells win, nothing is deleted or de-duplicated."""
    return pair_by_key(target, source, key).select(*coalesce_columns(target.columns))


def latest_values(
    source: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Per non-NULL key (and values of ``per``), each column's latest non-NULL value in ``order``.

    ``max`` over (order..., value) structs that exist only where the value is
    not NULL: a declarative aggregate, so each task pre-aggregates its rows and
    a hot key reaches the shuffle as one row per task.
    """
    order_cols = [F.col(c) for c in order]
    aggs = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(*order_cols, F.col(c).alias("_v")))).getField("_v").alias(c)
        for c in columns
        if c != key
    ]
    return source.where(F.col(key).isNotNull()).groupBy(key, *per).agg(*aggs)


def one_row_per_key(rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each non-NULL key once, with every column's latest non-NULL value; NULL-key rows as they are.

    Where ``order`` ties, the greatest value wins.
    """
    keyed = latest_values(rows, key, order, columns).select(*columns)
    return keyed.unionByName(rows.where(F.col(key).isNull()).select(*columns))


def dated_versions(source: DataFrame, key: str, date: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows (key, valid_from, valid_to, columns...): what held for a key from when to when.

    On each date a column holds the latest non-NULL value so far; dates that
    change nothing give no version.  Rows are first reduced to one for each key
    and date, so a window never sees more rows than there are dates.
    """
    by_date = Window.partitionBy(key).orderBy(date)
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = latest_values(source, key, order, columns, [date])
    states = daily.select(key, date, *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in columns])
    before = states.withColumn("_before", F.lag(F.struct(*columns)).over(by_date))
    versions = before.where(~F.struct(*columns).eqNullSafe(F.col("_before")))
    return versions.select(key, F.col(date).alias("valid_from"), F.lead(date).over(by_date).alias("valid_to"), *columns)


def merge_latest(target: DataFrame, source: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deterministic upsert: per key and column the latest non-NULL incoming value wins.

    Every target row of a key takes the key's latest values (keeping its own
    where the source has none); target duplicates stay duplicates; a new key
    is inserted once; NULL-key source rows are inserted as they are.
    """
    columns = target.columns
    src = source.select(*[c for c in columns if c in source.columns], *order)
    src = src.withColumns({c: F.col(c).cast(target.schema[c].dataType) for c in columns if c in source.columns})
    latest = latest_values(src, key, order, [c for c in columns if c in src.columns])
    lp = _prefixed(latest, "l_")
    updated = target.join(lp, F.col(key) == F.col("l_" + key), "left").select(
        *[
            (F.coalesce(F.col("l_" + c), F.col(c)) if ("l_" + c) in lp.columns and c != key else F.col(c)).alias(c)
            for c in columns
        ]
    )
    inserted = conform(latest.join(target.select(key).distinct(), key, "left_anti"), target.schema)
    null_keys = conform(src.where(F.col(key).isNull()), target.schema)
    return updated.unionByName(inserted).unionByName(null_keys)

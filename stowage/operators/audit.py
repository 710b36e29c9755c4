"""Audits of a keyed upsert and of deliveries, computed from aggregates.

Each audit aggregates per key or per partition first (map-side combine), so
a hot key or a dominant partition costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.operators.merge import INSERTED, KEPT, MATCHED, OUTCOME, pair_by_key


def duplicate_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once on either side, and the rows the upsert yields for each."""
    t = target.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_target"))
    s = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_source"))
    both = t.join(s, key, "full").fillna(0, ["n_target", "n_source"])
    merged = F.when((F.col("n_target") > 0) & (F.col("n_source") > 0), F.col("n_target") * F.col("n_source")).otherwise(
        F.col("n_target") + F.col("n_source")
    )
    return both.where((F.col("n_target") > 1) | (F.col("n_source") > 1)).select(
        key, "n_target", "n_source", merged.alias("n_merged")
    )


def _differs(merged: Column, stored: Column) -> Column:
    return ~merged.eqNullSafe(stored)


def upsert_outcomes(target: DataFrame, source: DataFrame, key: str, moved_by: Sequence[str]) -> DataFrame:
    """Rows of the upsert result by outcome (kept, inserted, updated, unchanged) and move."""
    pairs = pair_by_key(target, source, key)
    cols = target.columns
    changed = reduce(
        lambda a, b: a | b,
        [_differs(F.coalesce(F.col("s_" + c), F.col("t_" + c)), F.col("t_" + c)) for c in cols],
    )
    moved = reduce(
        lambda a, b: a | b,
        [_differs(F.coalesce(F.col("s_" + c), F.col("t_" + c)), F.col("t_" + c)) for c in moved_by],
    )
    outcome = (
        F.when(F.col(OUTCOME) == KEPT, F.lit("kept"))
        .when(F.col(OUTCOME) == INSERTED, F.lit("inserted"))
        .when(changed, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    is_moved = (F.col(OUTCOME) == MATCHED) & moved
    return (
        pairs.select(outcome.alias("outcome"), is_moved.alias("moved"))
        .groupBy("outcome", "moved")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def changed_cells(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Per non-key column over matched pairs: cells changed, and stored values kept over an incoming NULL."""
    pairs = pair_by_key(target, source, key).where(F.col(OUTCOME) == MATCHED)
    cols = [c for c in target.columns if c != key]
    aggs = []
    for i, c in enumerate(cols):
        s, t = F.col("s_" + c), F.col("t_" + c)
        aggs += [
            F.count_if(_differs(F.coalesce(s, t), t)).alias(f"c{i}"),
            F.count_if(s.isNull() & t.isNotNull()).alias(f"k{i}"),
        ]
    stack = ", ".join(f"'{c}', c{i}, k{i}" for i, c in enumerate(cols))
    return pairs.agg(*aggs).selectExpr(f"stack({len(cols)}, {stack}) as (`column`, n_changed, n_kept_null)")


def _partition_key(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def partition_changes(target: DataFrame, source: DataFrame, key: str, parts: Sequence[str]) -> DataFrame:
    """Per partition: rows before and after the upsert, and whether the upsert touches it.

    '' and NULL are one partition.  Touched: a merged row from a pair or an
    insert lands in it, or one of its stored rows has an incoming key.
    """
    pairs = pair_by_key(target, source, key)
    after_cols = [_partition_key(F.coalesce(F.col("s_" + p), F.col("t_" + p))).alias(p) for p in parts]
    after_rows = pairs.select(*after_cols, (F.col(OUTCOME) != KEPT).alias("_lands"))
    after = after_rows.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("n_after"), F.max(F.col("_lands")).alias("_t1")
    )
    keys = source.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_hit", F.lit(True))
    stored = target.join(keys, key, "left").select(
        *[_partition_key(F.col(p)).alias(p) for p in parts], F.coalesce(F.col("_hit"), F.lit(False)).alias("_hit")
    )
    before = stored.groupBy(*parts).agg(F.count(F.lit(1)).alias("n_before"), F.max("_hit").alias("_t2"))
    cond = reduce(lambda a, b: a & b, [before[p].eqNullSafe(after[p]) for p in parts])
    joined = before.join(after, cond, "full")
    return joined.select(
        *[F.coalesce(before[p], after[p]).alias(p) for p in parts],
        F.coalesce(F.col("n_before"), F.lit(0)).cast("bigint").alias("n_before"),
        F.coalesce(F.col("n_after"), F.lit(0)).cast("bigint").alias("n_after"),
        (F.coalesce(F.col("_t1"), F.lit(False)) | F.coalesce(F.col("_t2"), F.lit(False))).alias("touched"),
    )


def redelivered(landed_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Paths delivered more than once, first and last delivery, and whether all copies agree.

    Copies agree when every delivery holds the same multiset of (line_no,
    line).  The comparison is exact and distributed: lines of re-delivered
    files are counted per (path, line_no, line, delivery), then per (path,
    line_no, line) every delivery must hold the row equally often.  The
    shuffle keys include line_no, so a large file spreads over many tasks.
    """

    multi = landed_files.groupBy("path").agg(F.count(F.lit(1)).alias("n_deliveries")).where(
        F.col("n_deliveries") > 1
    )
    deliveries = landed_files.join(multi, "path").select("file_id", "path", "n_deliveries", "landed_at")
    copies = lines.join(deliveries.select("file_id", "path", "n_deliveries"), "file_id")
    per_copy = copies.groupBy("path", "n_deliveries", "line_no", "line", "file_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    per_row = per_copy.groupBy("path", "n_deliveries", "line_no", "line").agg(
        F.count(F.lit(1)).alias("n_files"), F.min("c").alias("lo"), F.max("c").alias("hi")
    )
    differing = per_row.where((F.col("n_files") != F.col("n_deliveries")) | (F.col("lo") != F.col("hi")))
    bad_paths = differing.select("path").distinct().withColumn("_bad", F.lit(True))
    summary = deliveries.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("first_file_id"),
        F.max(F.struct("landed_at", "file_id")).getField("file_id").alias("last_file_id"),
    )
    return summary.join(bad_paths, "path", "left").select(
        "path", "n_deliveries", "first_file_id", "last_file_id", F.col("_bad").isNull().alias("same_lines")
    )

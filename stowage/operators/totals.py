"""Totals of a table's partitions, kept current from the rows that each load takes out and puts in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.operators.merge import latest_values

LARGEST = 1e20


def summed_cents(amount: str) -> Column:
    """An amount rounded to cents, half away from zero; NULL if it isn't finite or too large to sum."""
    value = F.col(amount)
    usable = ~F.isnan(value) & (F.abs(value) < LARGEST)
    return F.when(usable, F.round(value.cast("string").cast("decimal(38,16)"), 2).cast("decimal(24,2)"))


def _counted(rows: DataFrame, parts: Sequence[str], amount: str, by: Sequence[str]) -> DataFrame:
    """Sums of rows' signs, of the signs of summed rows, and of signed amounts."""
    cents, sign = summed_cents(amount), F.col("_sign")
    stored = [F.nullif(p, F.lit("")).alias(p) if p == parts[-1] else F.col(p) for p in parts]
    marked = rows.select(*by, *stored, sign, cents.alias("_cents"))
    return marked.groupBy(*by, *parts).agg(
        F.sum("_sign").alias("n_rows"), F.sum(F.when(F.col("_cents").isNotNull(), sign).otherwise(0)).alias("n_summed"),
        F.coalesce(F.sum(F.col("_cents") * sign), F.lit(0)).cast("decimal(38,2)").alias(amount),
    )


def load_deltas(stored: DataFrame, changes: DataFrame, key: str, order: Sequence[str], parts: Sequence[str], amount: str, step: str) -> DataFrame:
    """What each load adds to and takes from each partition: rows (step, parts..., n_rows, n_summed, amount).

    A load merges its rows so that, for each key and column, the latest value
    that isn't NULL wins; rows without key are inserted.  Only the key's values
    before and after the load matter, so no load reads the table: the stored rows
    of changed keys are looked up once for all loads.
    """
    columns = [*parts, amount]
    by_load = Window.partitionBy(key).orderBy(step)
    own = latest_values(changes, key, order, columns, [step])
    now = own.select(key, step, *[F.last(c, ignorenulls=True).over(by_load.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_now_{c}") for c in columns])
    both = now.select("*", *[F.lag(f"_now_{c}").over(by_load).alias(f"_was_{c}") for c in columns], (F.row_number().over(by_load) > 1).alias("_merged"))
    kept = stored.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_old_{c}") for c in columns])
    rows = both.join(kept, F.col(key) == F.col("_key"), "left")

    def side(sign: int, prefix: str) -> DataFrame:
        return rows.select(step, F.lit(sign).alias("_sign"), "_merged", "_key", *[F.coalesce(f"{prefix}{c}", f"_old_{c}").alias(c) for c in columns])

    before = side(-1, "_was_").where(F.col("_merged") | F.col("_key").isNotNull())
    loose = changes.where(F.col(key).isNull()).select(step, F.lit(1).alias("_sign"), *columns)
    signed = side(1, "_now_").union(before).select(step, "_sign", *columns).unionByName(loose)
    changed = _counted(signed, parts, amount, [step])
    return changed.where((F.col("n_rows") != 0) | (F.col("n_summed") != 0) | (F.col(amount) != 0))


def totals_after_loads(stored: DataFrame, deltas: DataFrame, parts: Sequence[str], amount: str, step: str) -> DataFrame:
    """Each partition's totals at step 0 and after every load that changed them."""
    start = _counted(stored.select(F.lit(0).alias(step), F.lit(1).alias("_sign"), *parts, amount), parts, amount, [step])
    # A window holds one row for each load that changed the partition.
    so_far = Window.partitionBy(*parts).orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
    rows = start.unionByName(deltas.select(*start.columns))
    return rows.select(step, *parts, *[F.sum(c).over(so_far).cast(rows.schema[c].dataType).alias(c) for c in ("n_rows", "n_summed", amount)])

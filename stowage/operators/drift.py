"""Shifts in the values that deliveries bring, from stored quantile sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranks read from a sketch of this size are off by less than 0.005, however many
# values it holds and however often it was merged.
SKETCH = 1000
# Values, evenly spread over the ranks, that stand for all earlier ones.
POINTS = 500
LOW, HIGH = 0.25, 0.75


def value_sketches(values: DataFrame, size: int = SKETCH) -> DataFrame:
    """Rows (file_id, field, n_values, sketch) from rows (file_id, field, value); only finite values count."""
    finite = values.where("value is not null and not isnan(value) and abs(value) < double('inf')")
    return finite.groupBy("file_id", "field").agg(F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("value", size).alias("sketch"))


def shifted_files(sketches: DataFrame, date: str, size: int = SKETCH, low: float = LOW, high: float = HIGH) -> DataFrame:
    """Where each file's median lies among all values of earlier dates (``shift``), and whether that is unusual.

    ``shift`` is the share of earlier values below the median plus half of those
    equal to it, NULL without earlier values.  A NULL ``date`` is before all
    others.  Sketches are merged date by date: no file is read again.
    """
    daily = sketches.groupBy("field", date).agg(F.kll_merge_agg_double("sketch", size).alias("sketch"))
    earlier = Window.partitionBy("field").orderBy(F.asc_nulls_first(date)).rowsBetween(Window.unboundedPreceding, -1)
    first = F.row_number().over(Window.partitionBy("field").orderBy(F.asc_nulls_first(date))) == 1
    before = daily.select(F.col("field").alias("_field"), F.col(date).alias("_date"), F.kll_merge_agg_double("sketch", size).over(earlier).alias("_merged"), first.alias("_first"))
    before = before.select("_field", "_date", F.when(~F.col("_first"), F.col("_merged")).alias("_before"))
    files = sketches.withColumn("median", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5).cast("double")))
    rows = files.join(before, (F.col("field") == F.col("_field")) & F.col(date).eqNullSafe(F.col("_date")))
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    spread = F.kll_sketch_get_quantile_double("_before", ranks)
    below, same = (F.size(F.filter(spread, test)) for test in (lambda v: v < F.col("median"), lambda v: v == F.col("median")))
    shift = (below + same / 2) / POINTS
    found = rows.select("file_id", "field", "n_values", "median", F.when(F.col("_before").isNotNull(), shift).alias("shift"))
    return found.withColumn("drifted", F.coalesce((F.col("shift") < low) | (F.col("shift") > high), F.lit(False)))

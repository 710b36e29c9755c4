"""Global orderings and running totals without funnelling rows through one task."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.session import work_root

# Steps per bucket of a running total: the per-bucket totals (a small table)
# are summed in order, then each bucket adds its offset to its own running sum.
BUCKET = 10_000


def number_rows(df: DataFrame, order: Sequence[str], name: str = "step") -> DataFrame:
    """Dense 1-based position of each row in a total order.

    Rows are range-partitioned and written once with their partition's number;
    each partition numbers its own rows, and per-partition counts (one row per
    partition) give the offsets.  Counts and numbers come from the same stored
    partitions, and no single task sees all rows.
    """
    path = f"{work_root(df.sparkSession)}/stowage/ordered_{uuid.uuid4().hex}"
    df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    # One row per partition of the range-partitioned input.
    return local.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_off") + F.col("_rn")
    ).drop("_pid", "_rn", "_off")


def running_sums(df: DataFrame, step: str, columns: Sequence[str], prefix: str = "cum_") -> DataFrame:
    """Running totals of ``columns`` over dense integer ``step`` (1, 2, ...)."""
    b = df.withColumn("_bucket", F.floor((F.col(step) - 1) / BUCKET))
    totals = b.groupBy("_bucket").agg(*[F.sum(c).alias("_t_" + c) for c in columns])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum("_t_" + c).over(before), F.lit(0)).alias("_o_" + c) for c in columns]
    )
    within = Window.partitionBy("_bucket").orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
    # One row per BUCKET steps.
    out = b.join(F.broadcast(offsets), "_bucket")
    return out.select(
        *df.columns, *[(F.col("_o_" + c) + F.sum(c).over(within)).alias(prefix + c) for c in columns]
    )

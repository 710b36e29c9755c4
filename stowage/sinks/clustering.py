"""Tables laid out so that a lookup by any of several columns opens few data files.

Rows are sorted along a curve that takes turns between the columns (Z-order), so
each file covers a short range of every one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.sinks.tables import replace_contents

FILES = 96
# Steps of each column's range, as powers of two.
STEPS = 5


def _number(table: DataFrame, column: str) -> Column:
    """A number in the column's order; numeric, date and time columns have one."""
    kind = table.schema[column].dataType
    if isinstance(kind, T.DateType):
        return F.unix_date(column).cast("long")
    return F.unix_micros(column) if isinstance(kind, T.TimestampType) else F.col(column)


def curve_position(table: DataFrame, columns: Sequence[str], steps: int = STEPS) -> Column:
    """Place on the curve: the bits of each column's step, interleaved.  Steps hold about as many rows each; NULL is in the first."""
    shares = [i / 2**steps for i in range(1, 2**steps)]
    limits = table.agg(*[F.percentile_approx(_number(table, c), shares, 10_000).alias(c) for c in columns]).first()
    place = F.lit(0)
    for i, c in enumerate(columns):
        number = _number(table, c)
        step = sum((F.coalesce(number > v, F.lit(False)).cast("int") for v in sorted(set(limits[c] or ()))), F.lit(0))
        for bit in range(steps):
            place = place + F.shiftleft(F.shiftright(step, bit).bitwiseAND(1), bit * len(columns) + len(columns) - 1 - i)
    return place


def cluster(spark: SparkSession, table: str, columns: Sequence[str], version_root: str, files: int = FILES) -> str:
    """Rewrite an unpartitioned table into about ``files`` files of like size along the curve.

    The rows are staged completely before the table switches to them, so a job
    that stops leaves it as it was.
    """
    rows = spark.table(table)
    # Rows at one place are told apart by their contents, so that a frequent value is split too.
    order = [curve_position(rows, columns), *columns, F.xxhash64(*rows.columns)]
    return replace_contents(rows.repartitionByRange(files, *order), table, version_root)


def files_read(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    """Data files that a lookup of one value opens, by column, averaged over all rows' own values.

    A file is opened if the value lies between its smallest and largest one.
    """
    rows = spark.table(table)
    numbers = rows.select(F.col("_metadata.file_path").alias("_file"), *[_number(rows, c).alias(c) for c in columns])
    ends = numbers.groupBy("_file").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]).collect()

    def opened(c: str) -> Column:
        starts, stops = (F.array(*[F.lit(e[f"{side}_{c}"]) for e in ends if e[f"{side}_{c}"] is not None]) for side in ("min", "max"))
        return F.size(F.filter(starts, lambda x: x <= F.col(c))) - F.size(F.filter(stops, lambda x: x < F.col(c)))

    found = numbers.agg(*[F.avg(F.when(F.col(c).isNotNull(), opened(c))).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(len(ends)).cast("long").alias("n_files"), F.col(c).alias("files_read")) for c in columns])
    return found.select(F.inline(rows))

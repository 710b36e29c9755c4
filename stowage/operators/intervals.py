"""Joins in time: values that held on a day, and periods that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, day: str, columns: Sequence[str], since: str = "valid_from") -> DataFrame:
    """``rows`` with ``columns`` of the version of their ``key`` that held on their ``day``.

    A key's versions hold from their ``since`` on, NULL being before every day,
    until the next one.  Rows without key, day or version get NULL.

    Each key's asked days and versions are sorted together and the latest
    version is carried forward.  A key has no more of either than there are days,
    however many rows ask: equal questions are answered once.
    """
    asked = rows.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(key, F.col(day).alias("_day")).distinct()
    version = F.struct(*columns).alias("_version")
    both = versions.select(key, F.col(since).alias("_day"), version).unionByName(asked, allowMissingColumns=True)
    # A version counts from its own day on.
    order = Window.partitionBy(key).orderBy(F.asc_nulls_first("_day"), F.isnull("_version")).rowsBetween(Window.unboundedPreceding, 0)
    answers = both.withColumn("_held", F.last("_version", ignorenulls=True).over(order)).where("_version is null")
    answers = answers.select(F.col(key).alias("_key"), "_day", "_held")
    joined = rows.join(answers, (F.col(key) == F.col("_key")) & (F.col(day) == F.col("_day")), "left")
    return joined.select(*rows.columns, *[F.col("_held").getField(c).alias(c) for c in columns])


def merged_periods(versions: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Rows (key, name, start, end): longest runs of successive versions with one ``value`` that isn't NULL.

    A NULL start is before every day, a NULL end after every day.
    """
    by_date = Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from"))
    rows = versions.select(key, "valid_from", "valid_to", value.alias(name))
    changed = (~F.col(name).eqNullSafe(F.lag(name).over(by_date))).cast("int")
    runs = rows.withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(by_date)).where(F.col(name).isNotNull())
    first, last = (f(F.struct(F.isnotnull(c).alias("dated") if c == "valid_from" else F.isnull(c).alias("open"), c)) for f, c in ((F.min, "valid_from"), (F.max, "valid_to")))
    return runs.groupBy(key, name, "_run").agg(first.getField("valid_from").alias("start"), last.getField("valid_to").alias("end")).drop("_run")


def overlapping_pairs(periods: DataFrame, key: str, group: str) -> DataFrame:
    """Pairs of periods of one ``group`` but different keys that share a day, each pair once.

    Rows (key_1, key_2, group, overlap_from, overlap_to), the smaller key first;
    overlap_to is not part of the overlap.  An overlap begins when the later of
    both periods does.  Periods are therefore listed under every month they
    touch, and each looks only at others of the month in which it begins: a
    group with long histories is dealt over many tasks.
    """
    early = F.to_date(F.lit("0001-01-01"))
    dated = periods.withColumns({"_from": F.coalesce("start", early), "_to": F.coalesce("end", F.to_date(F.lit("9999-12-31")))})
    # Open periods are listed up to the last month in which one begins.
    last = periods.agg(F.max("start")).first()[0]
    month = F.when(F.col("start").isNull(), early).otherwise(F.trunc("start", "month"))
    begin = dated.select(F.col(key).alias("_k2"), group, F.col("_from").alias("_f2"), F.col("_to").alias("_t2"), month.alias("_month"))
    first_dated = periods.agg(F.min("start")).first()[0]
    if first_dated is None:
        months = F.array(early)
    else:
        reach = F.sequence(
            F.trunc(F.greatest("_from", F.lit(first_dated)), "month"), F.trunc(F.greatest(F.least("_to", F.lit(last)), F.col("_from"), F.lit(first_dated)), "month"), F.expr("interval 1 month")
        )
        months = F.when(F.col("start").isNull(), F.concat(F.array(early), reach)).otherwise(reach)
    held = dated.select(F.col(key).alias("_k1"), group, F.col("_from").alias("_f1"), F.col("_to").alias("_t1"), F.explode(months).alias("_month"))
    # Of two that begin on the same day, the larger key counts as the later one.
    later = (F.col("_f1") < F.col("_f2")) | ((F.col("_f1") == F.col("_f2")) & (F.col("_k1") < F.col("_k2")))
    pairs = held.join(begin, [group, "_month"]).where((F.col("_k1") != F.col("_k2")) & later & (F.col("_f2") < F.col("_t1")))
    end = F.least("_t1", "_t2")
    return pairs.select(
        F.least("_k1", "_k2").alias(f"{key}_1"), F.greatest("_k1", "_k2").alias(f"{key}_2"), group,
        F.nullif("_f2", early).alias("overlap_from"), F.nullif(end, F.to_date(F.lit("9999-12-31"))).alias("overlap_to"),
    )

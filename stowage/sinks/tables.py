"""Catalog tables: create, append, replace, and overwrite partitions.

Writes always match columns by name (a DataFrame is conformed to the table's
schema before ``insertInto``, which is positional).  A whole-table replace
never empties the table on failure: the new contents are written to a fresh
folder first and the table is then pointed at it with one catalog update.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stowage.operators.columns import conform, partitions_last
from stowage.session import scoped_conf

DEFAULT_FORMAT = "orc"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"table {name} has no location")


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    fmt: str = DEFAULT_FORMAT,
) -> None:
    """Create an empty table if absent; partition columns go last."""
    ordered = T.StructType(
        [f for f in schema if f.name not in partition_by] + [schema[p] for p in partition_by]
    )
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(ordered)}) USING {fmt}{parts}")


def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    # Rebalance on the partition columns: few files per partition, and adaptive
    # execution splits a partition value that holds most rows.
    return df.hint("rebalance", *partition_by) if partition_by else df


def append(
    df: DataFrame, name: str, partition_by: Sequence[str] = (), fmt: str = DEFAULT_FORMAT
) -> None:
    """Append rows, creating the table (ORC by default) if absent; columns match by name.

    Not idempotent: appending the same batch twice holds it twice.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        create_table(spark, name, df.schema, partition_by, fmt)
    target = spark.table(name).schema
    parts = partition_columns(spark, name)
    _balanced(conform(df, target), parts).write.insertInto(name)


def create_from(df: DataFrame, name: str, partition_by: Sequence[str] = (), fmt: str = DEFAULT_FORMAT) -> None:
    """Create a new table holding ``df`` (nested columns kept); error if it exists."""
    writer = _balanced(partitions_last(df, list(partition_by)), partition_by).write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def stage(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> str:
    """Write ``df`` completely to ``path`` (a folder this run owns)."""
    df.write.format(fmt).mode("errorifexists").save(path)
    return path


def point_table_at(spark: SparkSession, name: str, path: str) -> None:
    """Switch an unpartitioned table to the data under ``path`` in one catalog update."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{_sql_text(path)}'")
    spark.sql(f"REFRESH TABLE {name}")


def replace_contents(df: DataFrame, name: str, version_root: str, fmt: str = DEFAULT_FORMAT) -> str:
    """Replace an unpartitioned table's rows with ``df``; on failure the old rows stay.

    The result is materialized in a new version folder before the catalog is
    touched, so reading the table while replacing it is safe and a failed job
    leaves the table as it was.  Earlier versions are left for rollback.
    """
    spark = df.sparkSession
    if partition_columns(spark, name):
        raise ValueError(f"{name} is partitioned; use overwrite_partitions")
    path = f"{version_root.rstrip('/')}/v_{uuid.uuid4().hex[:12]}"
    stage(conform(df, spark.table(name).schema), path, fmt)
    point_table_at(spark, name, path)
    return path


def overwrite_partitions(df: DataFrame, name: str, balance: bool = True) -> None:
    """Replace only the partitions that receive rows; all others keep their files.

    The session's dynamic overwrite mode is set around the write (a writer
    option is ignored by ``insertInto``) and restored afterwards.  With
    ``balance`` the rows are rebalanced on the partition columns first (few
    files per partition, large partitions split); a write known to fill a
    single small partition can skip that shuffle.
    """
    spark = df.sparkSession
    parts = partition_columns(spark, name)
    if not parts:
        raise ValueError(f"{name} is not partitioned")
    rows = conform(df, spark.table(name).schema)
    rows = _balanced(rows, parts) if balance else rows
    with scoped_conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        rows.write.insertInto(name, overwrite=True)


def _sql_text(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def partition_spec_sql(values: dict) -> str:
    """``col='v', ...`` for a partition; NULL and '' name the default partition."""
    items = []
    for k, v in values.items():
        items.append(f"`{k}`=NULL" if v is None or v == "" else f"`{k}`='{_sql_text(str(v))}'")
    return ", ".join(items)


def drop_partitions(spark: SparkSession, name: str, partitions: Sequence[dict]) -> None:
    """Drop partitions (no error for ones already gone)."""
    partitions = list(partitions)
    for i in range(0, len(partitions), 100):
        specs = ", ".join(f"PARTITION ({partition_spec_sql(p)})" for p in partitions[i : i + 100])
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")

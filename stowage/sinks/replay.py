"""Backfill: apply change files one at a time, in business order, resumably.

The change rows of all pending files are stored first.  Each file is then
committed on its own, as one partition of a change log keyed by file, before
the next file is applied; the table after
a file is the stored rows merged with the log so far (per key and column the
latest non-NULL value wins).  A stopped backfill resumes at the first file
with no committed partition, also if older files have landed since, and a
commit is a single catalog update, so no file is applied twice or in part.  The
audit after each step is derived from the log with aggregates and running sums,
and the final table is materialized once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.columns import conform
from stowage.operators.merge import merge_latest
from stowage.operators.ordering import running_sums
from stowage.session import work_root
from stowage.sinks.tables import DEFAULT_FORMAT, _sql_text, create_table, partition_spec_sql, table_exists

STEP = "step"
# The log's partition column: the file whose rows a partition holds.
APPLIED = "applied_file"


def committed_files(spark: SparkSession, log_table: str) -> set[int]:
    return {int(r.partition.split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {log_table}").collect()}


def overwrite_partitions(path: str | None, log_table: str, file_id: int, spark: SparkSession) -> None:
    """Commit one file: its partition of the log takes the rows stored at ``path`` (None: no rows) in one catalog update."""
    place = f" LOCATION '{_sql_text(path)}'" if path else ""
    spark.sql(f"ALTER TABLE {log_table} ADD IF NOT EXISTS PARTITION ({partition_spec_sql({APPLIED: file_id})}){place}")


def commit_files(spark: SparkSession, changes: DataFrame, steps: DataFrame, log_table: str) -> None:
    """Commit each pending file's change rows as a log partition, in step order.

    One job stores the rows of all pending files, each file's in a folder of its
    own; the files are then committed one by one.
    """
    changes = changes.withColumn(APPLIED, F.col("file_id"))
    if not table_exists(spark, log_table):
        create_table(spark, log_table, changes.schema, [APPLIED])
    done = committed_files(spark, log_table)
    pending = [r.file_id for r in steps.select(STEP, "file_id").orderBy(STEP).collect() if r.file_id not in done]
    if not pending:
        return
    stored = f"{work_root(spark)}/stowage/replayed_{uuid.uuid4().hex}"
    applied = spark.createDataFrame([(f,) for f in done], f"{APPLIED} bigint")
    rows = conform(changes, spark.table(log_table).schema).join(F.broadcast(applied), APPLIED, "left_anti")
    rows.hint("rebalance", APPLIED).write.format(DEFAULT_FORMAT).partitionBy(APPLIED).save(stored)
    filled = {r[APPLIED] for r in changes.select(APPLIED).distinct().collect()}
    for f in pending:
        overwrite_partitions(f"{stored}/{APPLIED}={f}" if f in filled else None, log_table, file_id=f, spark=spark)


def replay_audit(base: DataFrame, log: DataFrame, steps: DataFrame, key: str) -> DataFrame:
    """Rows and distinct keys of the table after every step."""
    log = log.join(steps.select("file_id", STEP), "file_id")
    n_rows = base.count()
    base_keys = base.where(F.col(key).isNotNull()).select(key).distinct()
    n_keys = base_keys.count()
    first = log.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(STEP).alias(STEP))
    new_keys = first.join(base_keys, key, "left_anti").groupBy(STEP).agg(F.count(F.lit(1)).alias("new_keys"))
    null_rows = log.where(F.col(key).isNull()).groupBy(STEP).agg(F.count(F.lit(1)).alias("null_rows"))
    per_step = (
        steps.select(STEP, "file_id")
        .join(new_keys, STEP, "left")
        .join(null_rows, STEP, "left")
        .fillna(0, ["new_keys", "null_rows"])
    )
    cum = running_sums(per_step, STEP, ["new_keys", "null_rows"])
    return cum.select(
        F.col(STEP).cast("int").alias(STEP),
        "file_id",
        (F.lit(n_rows) + F.col("cum_new_keys") + F.col("cum_null_rows")).cast("bigint").alias("n_rows"),
        (F.lit(n_keys) + F.col("cum_new_keys")).cast("bigint").alias("n_keys"),
    )


def replayed_table(base: DataFrame, log: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The stored rows after every committed step."""
    return merge_latest(base, log, key, order)

"""Per-batch transformations of the continuous loads, and the streaming latest-wins upsert."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.types import FEED_FIELDS
from stowage.operators import quality
from stowage.operators.columns import conform
from stowage.sinks.tables import create_from, create_table, drop_partitions, overwrite_partitions, table_exists
from stowage.sources import delimited, json_lines
from stowage.streaming.landing_stream import BATCH

ORDER = ("_listed", "file_date", "landed_at", "file_id", "line_no")
BUCKET = "_bucket"


def lines_of(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """The listed files' lines.

    Files that land together have ids close to each other: their range lets the
    scan skip the row groups that a table in file order has for all others.
    """
    first, last = listing.select(F.min("file_id"), F.max("file_id")).first()
    return lines.where(F.col("file_id").between(first, last)).join(listing.select("file_id"), "file_id", "left_semi")


def typed_rows(text_lines: DataFrame):
    """Handler: scan_typed rows (with file_id, line_no) of the batch's new files."""

    def handle(listing: DataFrame, batch_id: int) -> DataFrame:
        return delimited.scan_typed(lines_of(text_lines, listing), listing)

    return handle


def json_rows(spark: SparkSession, json_table: DataFrame, sample: str = json_lines.ACCOUNT_SAMPLE):
    """Handler: JSON rows under the sample's schema, of the batch's new files."""
    schema = json_lines.schema_from_example(spark, sample)

    def handle(listing: DataFrame, batch_id: int) -> DataFrame:
        return json_lines.parse_json_lines(lines_of(json_table, listing), schema)

    return handle


def quarantine_rows(text_lines: DataFrame):
    """Handler: malformed delimited records of the batch's new files."""

    def handle(listing: DataFrame, batch_id: int) -> DataFrame:
        return quality.quarantine_delimited(quality.classified_lines(lines_of(text_lines, listing), listing))

    return handle


def metrics_rows(text_lines: DataFrame):
    """Handler: one reconciliation row per new delimited file."""

    def handle(listing: DataFrame, batch_id: int) -> DataFrame:
        return quality.reconcile_files(quality.classified_lines(lines_of(text_lines, listing), listing))

    return handle


def ordered_typed_rows(text_lines: DataFrame):
    """Handler: typed change rows with their file's ordering columns (a change log)."""

    def handle(listing: DataFrame, batch_id: int) -> DataFrame:
        rows = delimited.scan_typed(lines_of(text_lines, listing), listing)
        order = listing.select("file_id", "file_date", "landed_at", F.col("path").isNotNull().cast("int").alias("_listed"))
        return rows.join(order, "file_id", "left")

    return handle


# A task writes a bucket, so buckets are small enough to keep many tasks busy and few enough for a catalog.
ROWS_A_BUCKET = 25_000
MOST_BUCKETS = 10_000
BUCKETS_PROPERTY = "stowage.buckets"


class LatestWinsState:
    """Streaming latest-wins upsert state, kept in hash buckets of the key.

    The state holds, per key and column, the (order..., value) of the latest
    non-NULL incoming value seen so far.  Combining is a max, so arrival order
    never matters and re-applying a batch after a restart changes nothing.
    State, stored rows and the result are partitioned by the key's bucket;
    each batch reads and writes only the buckets its keys fall in, so a batch
    costs its own size plus those buckets, not the whole table.  State is never
    overwritten: a batch writes its buckets' new versions beside the ones it
    read, and drops only those that were older still.  A batch that stops
    anywhere is simply applied again.  NULL-key rows are inserted as they are,
    in a partition of their own batch.

    Unless given, the number of buckets follows from the stored rows when the
    tables are created, and stays with them.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, key: str, change_log: str, state_table: str,
                 result_table: str, base_table: str, columns=FEED_FIELDS, buckets: int | None = None):
        self.spark, self.base, self.key = spark, base, key
        self.change_log, self.state_table, self.result_table = change_log, state_table, result_table
        self.base_table, self.columns, self.buckets = base_table, list(columns), buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def _state_schema(self) -> T.StructType:
        base = self.base.schema
        fields = [T.StructField(self.key, base[self.key].dataType)]
        order_types = dict(_order_types())
        for c in self.columns:
            if c == self.key:
                continue
            inner = [T.StructField(o, order_types[o]) for o in ORDER] + [T.StructField("_v", base[c].dataType)]
            fields.append(T.StructField(c, T.StructType(inner)))
        return T.StructType(fields + [T.StructField(BATCH, T.LongType()), T.StructField(BUCKET, T.IntegerType())])

    def _settled_buckets(self) -> int:
        """The number of buckets kept with the state table, chosen on first use."""
        kept = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.state_table}").collect()}
        if BUCKETS_PROPERTY in kept:
            return int(kept[BUCKETS_PROPERTY])
        number = self.buckets or min(max(self.base.count() // ROWS_A_BUCKET, 1), MOST_BUCKETS)
        self.spark.sql(f"ALTER TABLE {self.state_table} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{number}')")
        return number

    def _write_buckets(self, rows: DataFrame, table: str) -> None:
        """Replace the buckets that receive rows, each written by a task of its own."""
        overwrite_partitions(rows.repartitionById(self.buckets, F.col(BUCKET)), table, balance=False)

    def ensure(self) -> None:
        if not table_exists(self.spark, self.state_table):
            create_table(self.spark, self.state_table, self._state_schema(), [BATCH, BUCKET])
        # Settled before any row is filed under a bucket, so a restart finds the same number.
        self.buckets = self._settled_buckets()
        if not table_exists(self.spark, self.base_table):
            stored = self.base.withColumn(BUCKET, F.when(F.col(self.key).isNull(), F.lit(-1)).otherwise(self._bucket()))
            create_from(stored, self.base_table, [BUCKET])
        if not table_exists(self.spark, self.result_table):
            create_from(self.spark.table(self.base_table), self.result_table, [BUCKET])

    def _versions(self, batch_id: int) -> dict[int, list[int]]:
        """Earlier batches that hold state of each bucket, latest first: two a bucket at most."""
        held = self.spark.table(self.state_table).where(F.col(BATCH) < batch_id).groupBy(BUCKET).agg(F.collect_set(BATCH).alias("b"))
        return {r[BUCKET]: sorted(r.b, reverse=True) for r in held.collect()}

    def apply(self, batch_id: int) -> None:
        rows = self.spark.table(self.change_log).where(F.col(BATCH) == batch_id)
        cols = [c for c in self.columns if c != self.key]
        keyed = rows.where(F.col(self.key).isNotNull())
        wrapped = keyed.select(
            self.key,
            *[F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in ORDER], F.col(c).alias("_v"))).alias(c) for c in cols],
        ).withColumn(BUCKET, self._bucket())
        touched = sorted(r[BUCKET] for r in wrapped.select(BUCKET).distinct().collect())
        if touched:
            in_touched = F.col(BUCKET).isin(touched)
            versions = {b: v for b, v in self._versions(batch_id).items() if b in touched}
            table = self.spark.table(self.state_table)
            old = [table.where((F.col(BATCH) == at) & F.col(BUCKET).isin([b for b, v in versions.items() if v[0] == at]))
                   for at in {v[0] for v in versions.values()}]
            state = (
                reduce(DataFrame.unionByName, [wrapped, *(o.drop(BATCH) for o in old)])
                .groupBy(BUCKET, self.key)
                .agg(*[F.max(c).alias(c) for c in cols])
            )
            self._write_buckets(state.withColumn(BATCH, F.lit(batch_id).cast("long")), self.state_table)
            drop_partitions(self.spark, self.state_table, [{BATCH: at, BUCKET: b} for b, v in versions.items() for at in v[1:]])
            current = self.spark.table(self.state_table).where(in_touched & (F.col(BATCH) == batch_id))
            latest = current.select(self.key, BUCKET, *[F.col(c).getField("_v").alias(c) for c in cols])
            lp = latest.select(*[F.col(c).alias("l_" + c) for c in latest.columns])
            stored = self.spark.table(self.base_table).where(in_touched)
            updated = stored.join(lp, F.col(self.key) == F.col("l_" + self.key), "left").select(
                *[(F.coalesce(F.col("l_" + c), F.col(c)) if c in cols else F.col(c)).alias(c) for c in self.base.columns],
                BUCKET,
            )
            inserted = latest.join(stored.select(self.key), self.key, "left_anti")
            inserted = conform(inserted, self.base.schema).withColumn(BUCKET, self._bucket())
            self._write_buckets(updated.unionByName(inserted), self.result_table)
        null_keys = conform(rows.where(F.col(self.key).isNull()), self.base.schema).withColumn(
            BUCKET, F.lit(-2 - batch_id)
        )
        overwrite_partitions(null_keys, self.result_table)

    def result(self) -> DataFrame:
        return self.spark.table(self.result_table).drop(BUCKET)


def _order_types():
    return [("_listed", T.IntegerType()), ("file_date", T.DateType()), ("landed_at", T.TimestampType()),
            ("file_id", T.LongType()), ("line_no", T.LongType())]

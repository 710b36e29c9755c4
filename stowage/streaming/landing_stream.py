"""Continuous loads driven by a stream of landed-file listings.

The listing of newly landed files (file_id, path, format, separator, header
flag, business date, arrival time) is read with Structured Streaming from a
folder of listing files.  Each micro-batch goes to ``foreachBatch``, which

1. keeps only each path's first delivery: within the batch the earliest
   arrival (then the smaller file_id), and never a path already read in an
   earlier batch, as recorded in a ledger table;
2. reads those files' lines (a semi-join of the static line table with the
   batch's file ids) and runs the job's own transformation;
3. writes the output and then the ledger rows as partitions named by the
   batch id, with dynamic partition overwrite.

Spark's checkpoint records which listing files each batch holds, so a batch
re-run after a stop reads the same files and overwrites its own partitions:
no file is lost or applied twice, however often the job stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stowage.functions.types import struct_of
from stowage.sinks.tables import create_table, overwrite_partitions, table_exists

BATCH = "_batch"
PATH_KEY = "_path_key"

LISTING_SCHEMA = struct_of(
    "file_id bigint, feed string, path string, fmt string, delimiter string, has_header boolean, "
    "file_date date, landed_at timestamp"
)

# Every batch searches the line tables for its files and commits two tables.
MOST_BATCHES = 6


def path_key(listing: DataFrame) -> DataFrame:
    """A file missing from the listing (NULL path) counts as its own path."""
    return listing.withColumn(
        PATH_KEY, F.coalesce(F.col("path"), F.concat(F.lit("#file:"), F.col("file_id").cast("string")))
    )


@dataclass
class LandingStream:
    """A continuous load: listing files under ``listing_dir`` feed ``handler``.

    ``handler(listing, batch_id)`` receives the batch's new first deliveries
    (listing rows) and returns the rows to append to ``output_table``;
    ``output_schema`` is the handler's row schema.  ``after_batch(batch_id)``
    runs once the batch's rows and ledger entries are committed.

    A batch takes ``files_per_trigger`` listing files, or more if there are so
    many that a start would otherwise need over ``MOST_BATCHES`` batches.
    """

    spark: SparkSession
    listing_dir: str
    work_dir: str
    output_table: str
    ledger_table: str
    output_schema: T.StructType
    handler: Callable[[DataFrame, int], DataFrame]
    files_per_trigger: int = 2
    after_batch: Callable[[int], None] | None = None

    def _ensure_tables(self) -> None:
        if not table_exists(self.spark, self.output_table):
            schema = T.StructType([*self.output_schema.fields, T.StructField(BATCH, T.LongType(), True)])
            create_table(self.spark, self.output_table, schema, [BATCH])
        if not table_exists(self.spark, self.ledger_table):
            ledger = struct_of(f"{PATH_KEY} string, file_id bigint, {BATCH} bigint")
            create_table(self.spark, self.ledger_table, ledger, [BATCH])

    def first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's listing rows that are the first delivery of a path not read before."""
        keyed = path_key(batch)
        firsts = keyed.groupBy(PATH_KEY).agg(F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("file_id"))
        seen = self.spark.table(self.ledger_table).where(F.col(BATCH) < batch_id).select(PATH_KEY)
        new = firsts.join(seen, PATH_KEY, "left_anti")
        return keyed.join(new, [PATH_KEY, "file_id"], "left_semi")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = self.first_deliveries(batch, batch_id).persist()
            rows = self.handler(new, batch_id).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            overwrite_partitions(rows, self.output_table)
            ledger = new.select(PATH_KEY, "file_id", F.lit(batch_id).cast("bigint").alias(BATCH))
            overwrite_partitions(ledger, self.ledger_table)
            new.unpersist()
            if self.after_batch is not None:
                self.after_batch(batch_id)
        finally:
            batch.unpersist()

    def files_a_batch(self) -> int:
        landed = len(self.spark.read.schema(LISTING_SCHEMA).parquet(self.listing_dir).inputFiles())
        return max(self.files_per_trigger, -(-landed // MOST_BATCHES))

    def start(self) -> StreamingQuery:
        """Process every listing file available now, in micro-batches, then stop."""
        self._ensure_tables()
        listings = (
            self.spark.readStream.schema(LISTING_SCHEMA)
            .option("maxFilesPerTrigger", self.files_a_batch())
            .parquet(self.listing_dir)
        )
        return (
            listings.writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.work_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )

    def run(self, stop_after_batches: int | None = None) -> None:
        """Run to completion; with ``stop_after_batches``, stop early (a restart resumes)."""
        q = self.start()
        if stop_after_batches is None:
            q.awaitTermination()
            return
        import time

        while q.isActive:
            progress = q.recentProgress
            if len([p for p in progress if p.get("numInputRows", 0) > 0]) >= stop_after_batches:
                q.stop()
                break
            time.sleep(0.2)
        q.awaitTermination()

    def output(self) -> DataFrame:
        return self.spark.table(self.output_table).drop(BATCH)

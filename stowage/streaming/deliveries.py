"""What arriving deliveries show about the feeds: late or missing days, and days on which both feeds agree.

Both follow the stream of listings.  Each batch stores what its new files add, in
partitions of its own, so a batch that stops is simply repeated; reports are
aggregates of what is stored so far and can be read after any batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.types import struct_of
from stowage.sources import delimited
from stowage.sources.json_lines import parse_json_lines
from stowage.streaming.loads import lines_of

LATE_AFTER_DAYS = 2
PARTNER_HOURS = 168

DAY_SCHEMA = struct_of("feed string, file_date date, n_files bigint, n_late bigint, complete_at timestamp")


def days_delivered(late_after: int = LATE_AFTER_DAYS) -> Callable[[DataFrame, int], DataFrame]:
    """Handler: for each feed and business day of a batch's new files, their number, how many were late, and the last arrival."""

    def handle(listing: DataFrame, batch_id: int) -> DataFrame:
        late = F.date_diff(F.to_date("landed_at"), "file_date") > late_after
        return listing.where("file_date is not null").groupBy("feed", "file_date").agg(
            F.count(F.lit(1)).alias("n_files"), F.count_if(late).alias("n_late"), F.max("landed_at").alias("complete_at")
        )

    return handle


def delivery_gaps(days: DataFrame) -> DataFrame:
    """Business days without a delivery (``missing``) or with a late one (``late``), from each feed's first day to its last."""
    seen = days.groupBy("feed", "file_date").agg(F.sum("n_files").alias("n_files"), F.sum("n_late").alias("n_late"), F.max("complete_at").alias("complete_at"))
    span = seen.groupBy("feed").agg(F.min("file_date").alias("first"), F.max("file_date").alias("last"))
    calendar = span.select("feed", F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("file_date"))
    found = calendar.join(seen, ["feed", "file_date"], "left").fillna(0, ["n_files", "n_late"])
    outcome = F.when(F.col("n_files") == 0, "missing").when(F.col("n_late") > 0, "late")
    return found.select("feed", "file_date", outcome.alias("outcome"), "n_files", "n_late", "complete_at").where("outcome is not null")


def accounts_delivered(text_lines: DataFrame, json_lines: DataFrame, schema: T.StructType, key: str) -> Callable[[DataFrame, int], DataFrame]:
    """Handler: the distinct accounts of a batch's new files; a file without any gives one row with a NULL account."""

    def handle(listing: DataFrame, batch_id: int) -> DataFrame:
        records = delimited.scan_typed(lines_of(text_lines, listing), listing).select("file_id", key)
        documents = parse_json_lines(lines_of(json_lines, listing), schema).select("file_id", key)
        held = records.unionByName(documents).where(F.col(key).isNotNull()).distinct()
        return listing.select("file_id", "fmt", "file_date", "landed_at").join(held, "file_id", "left")

    return handle


def matched_feeds(delivered: DataFrame, key: str, hours: int = PARTNER_HOURS) -> DataFrame:
    """For each file, its partners and how many of its accounts they have too.

    Partners are files of the other format for the same business day that landed
    at most ``hours`` apart.  Accounts only meet those of the same day.
    """
    files = delivered.groupBy("file_id", "fmt", "file_date", "landed_at").agg(F.count(key).alias("n_accounts"))
    other = files.select(F.col("file_id").alias("partner"), F.col("fmt").alias("_fmt"), "file_date", F.col("landed_at").alias("_landed"))
    apart = F.abs(F.unix_micros("landed_at") - F.unix_micros("_landed"))
    partners = files.join(other, "file_date").where((F.col("fmt") != F.col("_fmt")) & (apart <= hours * 3_600_000_000)).select("file_id", "partner")
    held = delivered.where(F.col(key).isNotNull()).select("file_id", "file_date", key)
    theirs = held.select(F.col("file_id").alias("partner"), "file_date", key)
    matched = held.join(theirs, ["file_date", key]).join(partners, ["file_id", "partner"], "left_semi")
    matched = matched.groupBy("file_id").agg(F.count_distinct(key).alias("n_matched"))
    counts = partners.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_partners"))
    return files.join(counts, "file_id", "left").join(matched, "file_id", "left").fillna(0).select("file_id", "n_partners", "n_accounts", "n_matched")

"""Reproducible shuffle into shards by a keyed permutation of global row numbers.

Rows are numbered 0 .. n-1 in the order of a hash of their values, so the
numbering does not depend on files or partitions.  A Feistel network permutes
the numbers; results that fall outside 0 .. n-1 walk on along their cycle until
they are back inside.  The permuted number p gives shard ``p % shards`` and slot
``p div shards``: shard sizes differ by one row at most, slots have no gaps, and
both can be computed again for any row number.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.staging import free_name, read_table

# Leading hash bits that deal rows out for numbering.  One count per bucket is
# sent to every executor: 65,536 rows at most, whatever the table's size.
BUCKET_BITS = 16
HALF_ROUNDS = 8
# Steps of the usual short walk; the full bound below follows if they don't suffice.
SHORT_WALK = 16


def permuted(number: str, n: int, seed: int) -> str:
    """SQL text: where the permutation of 0 .. n-1 keyed by ``seed`` sends ``number``."""
    a = math.isqrt(max(n, 1) - 1) + 1
    b = -(-max(n, 1) // a)
    outside = a * b - n  # a walk can't visit more points outside than there are

    def network(x: str, v: str) -> str:
        left = f"({v}.l + pmod(xxhash64({v}.r, {v}k, {seed}L), {a}L)) % {a}L"
        right = f"({v}.r + pmod(xxhash64({v}.l, {v}k, {seed}L), {b}L)) % {b}L"
        return (
            f"aggregate(sequence(1, {HALF_ROUNDS}), named_struct('l', {x} % {a}L, 'r', {x} div {a}L),"
            f" ({v}, {v}k) -> named_struct('l', if({v}k % 2 = 1, {left}, {v}.l), 'r', if({v}k % 2 = 0, {right}, {v}.r)),"
            f" {v} -> {v}.r * {a}L + {v}.l)"
        )

    first = network(f"cast({number} as bigint)", "s")
    if outside <= 0:
        return first
    return (
        f"aggregate(array({min(SHORT_WALK, outside)}L, {outside}L), {first},"
        f" (y, steps) -> if(y < {n}L, y, aggregate(sequence(1L, steps), y, (z, i) -> if(z < {n}L, z, {network('z', 't')}))))"
    )


def number_rows_by_hash(docs: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``docs`` with their global row numbers in column ``name``, and the number of rows.

    Equal rows are interchangeable: they are counted before they are shuffled,
    numbered as one block and repeated afterwards.
    """
    key, bucket, copies, end, offset = (free_name(docs.columns, c) for c in ("hash", "bucket", "copies", "end", "offset"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    hashed = F.xxhash64(*columns) if columns else F.lit(0).cast("long")
    in_bucket = F.shiftrightunsigned(F.col(key), 64 - BUCKET_BITS)
    counts = docs.select(hashed.alias(key)).groupBy(in_bucket.alias(bucket)).agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.selectExpr(
        f"{bucket}", f"coalesce(sum(n) over (order by {bucket} rows between unbounded preceding and 1 preceding), 0) as {offset}"
    )
    rows = docs.groupBy(*columns).agg(F.count(F.lit(1)).alias(copies)).withColumn(key, hashed).withColumn(bucket, in_bucket)
    blocks = rows.selectExpr("*", f"sum({copies}) over (partition by {bucket} order by {key}, hash({', '.join(f'`{c}`' for c in docs.columns)}) rows unbounded preceding) as {end}")
    numbered = blocks.join(F.broadcast(offsets), bucket).select(
        *columns, F.explode(F.sequence(F.col(offset) + F.col(end) - F.col(copies), F.col(offset) + F.col(end) - 1)).alias(name)
    )
    return numbered, docs.count()


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """``docs`` with ``shard`` (0 .. shards-1) and ``slot`` (0, 1, ... in each shard).

    Every row gets a place, whatever its values: NULLs hash like any value, and
    repeated rows take places of their own.  Columns of ``docs`` named shard or
    slot are replaced.  The same rows, seed and number of shards give the same
    places.  An empty table stays empty.
    """
    kept = docs.drop("shard", "slot")
    number = free_name(kept.columns, "row_number")
    place = free_name(kept.columns, "place")
    numbered, n = number_rows_by_hash(kept, number)
    placed = numbered.selectExpr(*(f"`{c}`" for c in kept.columns), f"{permuted(number, n, seed)} as {place}")
    return placed.selectExpr(
        *(f"`{c}`" for c in kept.columns), f"cast({place} % {shards} as int) as shard", f"{place} div {shards} as slot"
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Where each document goes when the corpus is dealt into shards of equal row counts.

    ``size`` is the text's UTF-8 bytes plus 16 for the record around it.
    ``law`` names what holds for the shards (``rows``: counts at most one apart);
    ``grown_shard`` is for laws that keep rows in place when a shard is added.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

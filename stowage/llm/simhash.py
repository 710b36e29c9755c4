"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints that differ in at most d of 64 bits agree up to d // segments bits
in one of their segments.  Each segment has a table of its values; fingerprints
look up the small Hamming ball around their own value there, and the matches'
whole distances decide.  Linked fingerprints form groups.  Where very many share
a value, as texts from one template do, they are linked through common points
between them instead of pair by pair.
"""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.llm.components import connected_components
from stowage.llm.staging import free_name, read_table, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 3
MAX_BITS = 3
# With halves of 32 bits, a table value is shared by few fingerprints even
# among billions, and three differing bits leave one half with at most one.
SEGMENTS = 2
SEED = 42
SLICE = 8192


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased, words are split at ASCII white space and a
    text shorter than a shingle counts as one.  A bit is set if more than half
    of the shingles' XXH64 hashes, repeats included, have it.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    total, ones = len(words) - last, np.zeros(64, np.int64)
    for i in range(0, total, SLICE):
        spans = zip(starts[i : min(i + SLICE, total)].tolist(), ends[i + last : i + last + SLICE].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, simhash("text"))


def _masks(part: int, width: int, bits: int) -> list[tuple[int, int, int, int]]:
    """Rows (part, mask, bits, outside): the masks of at most ``bits`` bits outside a segment, and all bits outside it."""
    free = [1 << b for b in range(64) if b // width != part]
    sums = [(sum(c), n) for n in range(bits + 1) for c in combinations(free, n)]
    return [tuple(int.from_bytes(v.to_bytes(8, "big"), "big", signed=True) for v in (part, mask, n, sum(free))) for mask, n in sums]


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS, crowd: int | None = None) -> DataFrame:
    """Links (u, v) of the distinct fingerprints in column ``print`` at most ``max_bits`` apart.

    All such pairs are links, except around a segment value that more than
    ``crowd`` fingerprints share (as many as there are masks in a ball, if not
    given).  There the number of links grows with the fingerprints, not with
    their pairs, and a chain of links joins every pair.
    """
    width, radius = 64 // segments, max_bits // segments
    if 64 % segments or radius > 1:
        raise ValueError("segments must divide 64 and leave at most one differing bit to one of them")
    parts = ", ".join(f"named_struct('part', {i}, 'value', shiftrightunsigned(print, {i * width}) & {(1 << width) - 1}L)" for i in range(segments))
    table = prints.selectExpr("print", f"inline(array({parts}))")
    # Of two values one bit apart, the one that lacks the bit finds the other.
    ball = f"concat(array(value), transform(filter(sequence(0, {width - 1}), b -> (shiftright(value, b) & 1L) = 0), b -> value | shiftleft(1L, b)))"
    probes = table.selectExpr("print as u", "part", "value as own", f"explode({ball if radius else 'array(value)'}) as found").withColumnRenamed("found", "value")

    # Two fingerprints that share a value are near if a point lies within
    # ``core`` bits of one and ``reach`` bits of the other.
    core, reach = max_bits // 2, max_bits - max_bits // 2
    masks = [row for part in range(segments) for row in _masks(part, width, reach)]
    shared = table.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > (crowd or len(masks) // segments))
    crowds = staged(shared.select("part", "value"), "crowded-values")

    matches = probes.join(table.join(crowds, ["part", "value"], "left_anti").withColumnRenamed("print", "v"), ["part", "value"])
    pairs = matches.where(f"u <> v and bit_count(u ^ v) <= {max_bits}").select("u", "v")
    # All fingerprints around a point link to one within its core.  Only so many
    # values are that near to a point, however many rows there are.
    around = probes.join(crowds, ["part", "value"], "left_semi").withColumn("apart", (F.col("own") != F.col("value")).cast("int"))
    points = around.join(F.broadcast(prints.sparkSession.createDataFrame(masks, "part int, mask long, bits int, outside long")), "part")
    points = points.where(F.col("bits") + F.col("apart") <= reach).selectExpr("part", "value", "(u ^ mask) & outside as point", "u", f"if(apart = 0 and bits <= {core}, u, null) as hub")
    hubs = points.withColumn("v", F.min("hub").over(Window.partitionBy("part", "value", "point")))
    links = pairs.union(hubs.where("u <> v").select("u", "v"))
    return links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _unsigned_hex(column: str) -> F.Column:
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (doc_id, text_hash, print, component_id) for each document.

    Documents belong together if a chain of fingerprints, each at most
    ``max_bits`` from the next, leads from one to the other; texts without words
    share fingerprint 0.  ``component_id`` is the group's smallest doc_id, NULL
    only if no member has one.  Repeated rows each keep their row.
    """
    rows = with_fingerprints(docs.select("doc_id", "text"), "print", shingle_words)
    rows = staged(rows.select("doc_id", F.xxhash64("text").alias("text_hash"), "print"), "fingerprints")
    prints = staged(rows.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(prints.select("print"), max_bits))
    members = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    ids = members.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = staged(members.join(ids, "root").select("print", "component_id", "root"), "groups")
    return rows.join(groups, "print", "left")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest doc_id stays.

    Documents without an id come last, equal ids are told apart by their texts,
    and of rows equal in both one stays.
    """
    order = F.struct(F.isnull("doc_id").alias("no_id"), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    grouped = staged(group_near_duplicates(docs, shingle_words, max_bits).select("root", order.alias("row")), "grouped")
    best = grouped.groupBy("root").agg(F.min("row").alias("row"))
    counted = grouped.groupBy("root", "row").agg(F.count(F.lit(1)).alias("copies"))
    stay = staged(counted.join(best, ["root", "row"]).select("row.id", "row.hash", "copies"), "representatives")

    def chosen(which: str) -> DataFrame:
        keys = stay.where(which)
        return docs.join(keys, docs["doc_id"].eqNullSafe(keys["id"]) & (F.xxhash64(docs["text"]) == keys["hash"]), "left_semi")

    single = chosen("copies = 1")
    if stay.where("copies > 1").isEmpty():
        return single
    key = free_name(docs.columns, "text_hash")
    return single.union(chosen("copies > 1").withColumn(key, F.xxhash64("text")).dropDuplicates(["doc_id", key]).drop(key))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return group_near_duplicates(docs).select("doc_id", _unsigned_hex("print").alias("fingerprint"), "component_id")

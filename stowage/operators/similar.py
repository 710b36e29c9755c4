"""Similar things without comparing all pairs: sets by sketches, names by shared pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hashes kept of each set: the estimated overlap of two large sets is off by
# less than 0.05 in all but one of about ten billion pairs.
SKETCH = 4096
# Smallest hashes by which sets find each other.  Two sets with an overlap of 0.6
# share none of them in one of about four billion cases.
PROBES = 24


def set_sketches(members: DataFrame, group: str, member: str, size: int = SKETCH) -> DataFrame:
    """Rows (group, n_members, hashes): the smallest hashes of each set's distinct members, ascending.

    A set of up to ``size`` members is held whole.  Sketches are small and can
    be stored: later sets are compared with them, not with the members.
    """
    hashed = members.where(F.col(member).isNotNull()).select(group, F.xxhash64(member).alias("hash")).distinct()
    sizes = hashed.groupBy(group).agg(F.count(F.lit(1)).alias("n_members"))
    smallest = hashed.withColumn("_at", F.row_number().over(Window.partitionBy(group).orderBy("hash"))).where(F.col("_at") <= size)
    return smallest.groupBy(group).agg(F.array_sort(F.collect_list("hash")).alias("hashes")).join(sizes, group)


def similar_sets(new: DataFrame, known: DataFrame, group: str, least: float = 0.5, size: int = SKETCH, probes: int = PROBES) -> DataFrame:
    """Pairs (group_1, group_2, n_shared, overlap) of a ``new`` and a ``known`` set that overlap by ``least`` or more.

    Both are sketches; a pair that stands in both tables appears once.  Overlap
    is the share of the members of either set that both have, estimated from the
    smallest hashes of the sets' union.
    """
    def probed(sketches: DataFrame, name: str) -> DataFrame:
        return sketches.select(F.col(group).alias(name), F.explode(F.slice("hashes", 1, probes)).alias("probe"))

    met = probed(new, "_a").join(probed(known, "_b"), "probe").where("_a <> _b")
    met = met.select(F.least("_a", "_b").alias(f"{group}_1"), F.greatest("_a", "_b").alias(f"{group}_2")).distinct()
    sketches = new.unionByName(known).dropDuplicates([group])
    for i in (1, 2):
        met = met.join(sketches.select(F.col(group).alias(f"{group}_{i}"), F.col("n_members").alias(f"n{i}"), F.col("hashes").alias(f"h{i}")), f"{group}_{i}")
    union = F.slice(F.array_sort(F.array_union("h1", "h2")), 1, size)
    seen = met.withColumn("_union", union).withColumn("_both", F.size(F.array_intersect("_union", F.array_intersect("h1", "h2"))))
    overlap = F.col("_both") / F.size("_union")
    shared = F.round(overlap / (1 + overlap) * (F.col("n1") + F.col("n2"))).cast("long")
    return seen.select(f"{group}_1", f"{group}_2", shared.alias("n_shared"), overlap.alias("overlap")).where(F.col("overlap") >= least)


def near_names(names: DataFrame, name: str, short: int = 5, long: int = 10) -> DataFrame:
    """Pairs (name_1, name_2, n_edits) of distinct names that one typo separates, or two in long names.

    An edit inserts, removes or replaces a character.  Names of ``short``
    characters or more may differ by one, those of ``long`` or more (the shorter
    counts) by two.  The shorter name is cut into three pieces; two edits leave one
    of them whole, so the longer name holds it within two places of where it
    was.  Names meet by such pieces only, and the edit distance decides.
    """
    sized = names.select(F.col(name).alias("name"), F.char_length(name).alias("n")).where(F.col("n") >= short)
    pieces = "transform(sequence(0, 2), i -> named_struct('i', i, 'at', int(i * {n} / 3), 'len', int((i + 1) * {n} / 3) - int(i * {n} / 3)))"
    index = sized.select(F.col("name").alias("a"), F.col("n").alias("size"), F.expr(f"inline({pieces.format(n='n')})"))
    index = index.select("a", "size", "i", F.expr("xxhash64(substring(a, at + 1, len))").alias("piece"))
    sizes = sized.select(F.col("name").alias("b"), "n", F.expr(f"explode(sequence(greatest(n - 2, {short}), n))").alias("size"))
    probes = sizes.select("b", "n", "size", F.expr(f"inline({pieces.format(n='size')})"))
    places = F.expr("explode(array_distinct(transform(sequence(greatest(at - 2, 0), least(at + 2, n - len)), p -> xxhash64(substring(b, p + 1, len)))))")
    probes = probes.where("n - len >= greatest(at - 2, 0)").select("b", "size", "i", places.alias("piece"))
    met = index.join(probes, ["size", "i", "piece"]).where("a <> b").select(F.least("a", "b").alias("name_1"), F.greatest("a", "b").alias("name_2")).distinct()
    edits = met.withColumn("n_edits", F.levenshtein("name_1", "name_2", 2))
    shorter = F.least(F.char_length("name_1"), F.char_length("name_2"))
    return edits.where(F.col("n_edits").between(1, F.when(shorter >= long, 2).otherwise(1)))

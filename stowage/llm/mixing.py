"""Mixing sources to target weights by repeating documents.

Word counts per source give each source a target and a repetition rate.  A
document appears floor(rate) times, plus once more if a draw seeded by its own
values falls below the rate's fraction, so no step orders or gathers documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.staging import broadcast_if_small, free_name, read_table, staged, word_count
from stowage.operators.ordering import number_rows


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Words to take from each source, given rows of (source, source_size, weight).

    Together the sources give ``share`` times all words, by weight.  A target
    stops at ``most`` times its source's size; what lies above is shared out
    again by weight until no target is above.
    """
    total, weights = sizes.select(F.sum("source_size"), F.sum("weight")).first()
    budget, stopped = share * (total or 0), -1
    level = budget / weights if weights else 0.0  # words per unit of weight
    while weights:
        full = F.col("source_size") * most < F.col("weight") * level
        n, used, rest = sizes.select(
            F.count_if(full), F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if n == stopped or not rest:
            break
        stopped, level = n, (budget - most * (used or 0)) / rest
    return sizes.withColumn("target", F.least(F.col("source_size") * most, F.col("weight") * F.lit(float(level))).cast("double"))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 11
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes each.

    Sources in code point order, NULL last, take ``weights`` in turn.  Texts
    that are NULL or empty have size 0; a source without words has target 0 and
    its documents get no copies.  Rows equal in doc_id and text share one draw.
    Columns of ``docs`` with the names above are replaced.
    """
    kept = docs.drop("size", "source_size", "target", "copies")
    sized = kept.withColumn("size", word_count(F.col("text")))
    totals = staged(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    ranked = number_rows(totals.withColumn("no_source", F.isnull("source")), ["no_source", "source"], "rank")
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    sizes = staged(ranked.select("source", "source_size", turn.alias("weight")), "source-weights")
    key = free_name(sized.columns, "mixed_source")
    rates = staged(source_targets(sizes, share, most), "source-targets").select(F.col("source").alias(key), "source_size", "target")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return sized.join(broadcast_if_small(rates), F.col("source").eqNullSafe(F.col(key)), "left").drop(key).withColumn("copies", copies)


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` say, without the mixing columns."""
    rows = mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return rows.drop("size", "source_size", "target", "copies")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, and its source's target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

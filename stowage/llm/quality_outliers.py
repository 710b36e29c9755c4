"""Quality rules and robust multivariate outliers among text statistics.

A minimum-covariance-determinant estimate describes the usual statistics of each
language and source: starting at the medians, concentration steps refit centre
and covariance to the 60 % of the rows that lie closest, so that junk, being a
minority, doesn't shape what counts as usual.  An estimate is drawn towards that
of its language, and that one towards the whole corpus's, the more the fewer rows
it has.  Texts at a large Mahalanobis distance are rejected.  Every step
aggregates all rows of the corpus.
"""

from __future__ import annotations

import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.staging import broadcast_if_small, read_table, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Transformed statistics are whole numbers of this many parts, so that sums and
# quantiles come out the same in any order.
PARTS = 256
# Share of the rows each concentration step refits to, and number of steps.
CORE, STEPS = 0.6, 4
# How much wider four normal variables spread than the closest 60 % of their rows.
WHOLE_SPREAD = 1.82
# Spread that each transformed statistic is granted at least: most clean texts
# have no symbols or repeated lines at all.
LEAST_SPREAD = (0.12, 0.25, 0.12, 0.12)
# Rows that the estimate above (of the language or the corpus) counts for in another.
PRIOR_ROWS = 50
# One clean text in so many may be rejected, were the statistics normal.
REJECT_ONE_IN = 1_000_000


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    ids: dict[bytes, int] = {}
    order = np.array([ids.setdefault(w, len(ids)) for w in words], dtype=np.int64)
    covered = np.zeros(len(words), dtype=bool)
    if len(words) > 3:
        pairs = order[:-1] * len(ids) + order[1:]
        if len(ids) > 1 << 20:  # keep the combined numbers within 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, at, times = np.unique(pairs[:-1] * len(ids) + order[2:], return_inverse=True, return_counts=True)
        repeated = times[at] > 1
        for i in range(3):
            covered[i : len(words) - 2 + i] |= repeated
    return (
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), int(covered.sum()),
    )


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in STATISTICS]))
def statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS))


def _transformed() -> Column:
    """Word length, symbols, repeated lines and repeated words, on scales where usual texts spread evenly."""
    words = F.greatest("n_words", F.lit(1))
    values = (
        F.log(F.greatest("word_chars", F.lit(1)) / words),
        F.log1p(20 * F.col("n_symbols") / words),
        F.log1p(F.col("n_dup_lines")) / 4,
        F.asin(F.sqrt(F.col("n_repeat_words") / words)),
    )
    return F.array(*(F.round(v * PARTS).cast("long") for v in values))


@F.pandas_udf(T.StructType([T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("center", "inverse")]))
def refit(n: pd.Series, sums: pd.Series, products: pd.Series) -> pd.DataFrame:
    """Centre and inverse covariance from counts, sums and sums of products of the corpus, the language and the source."""
    out = []
    for levels in zip(n, sums, products):
        center = covariance = None
        for count, s, p in zip(*levels):
            own = np.array(s) / count
            spread = WHOLE_SPREAD * (np.array(p).reshape(len(s), -1) / count - np.outer(own, own))
            if center is None:
                center, covariance = own, spread
                continue
            weight, off = count / (count + PRIOR_ROWS), own - center
            covariance = weight * spread + (1 - weight) * covariance + weight * (1 - weight) * np.outer(off, off)
            center = center + weight * off
        floor = np.diag((np.array(LEAST_SPREAD) * PARTS) ** 2)
        out.append((center, np.linalg.inv(covariance + floor).ravel()))
    return pd.DataFrame(out, columns=["center", "inverse"])


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from its pool's centre."""
    d = len(LEAST_SPREAD)
    off = [F.col("x")[i] - F.col("center")[i] for i in range(d)]
    return sum(off[i] * off[j] * F.col("inverse")[i * d + j] for i in range(d) for j in range(d))


def pools() -> list[Column]:
    """The pools that a row belongs to: the corpus, its language, and its language and source."""
    return [F.lit("corpus"), *(F.concat(F.lit(f"{len(by)} "), F.to_json(F.struct(*by))) for by in (["lang"], ["lang", "source"]))]


def fit_usual(rows: DataFrame) -> DataFrame:
    """Rows (pool, center, inverse) from rows (lang, source, x), by concentration steps over all rows."""
    d = len(LEAST_SPREAD)
    above = F.explode(F.transform(F.sequence(F.lit(1), F.lit(3)), lambda i: F.slice("pools", F.lit(1), i))).alias("above")
    lines = rows.groupBy("lang", "source").agg(F.array(*pools()).alias("pools")).select(above).distinct()
    lines = staged(lines.select(F.element_at("above", -1).alias("member"), F.posexplode("above").alias("level", "pool")), "pools")
    rows = rows.select("x", F.explode(F.array(*pools())).alias("pool"))
    medians = rows.groupBy("pool").agg(*(F.percentile(F.col("x")[i], F.lit(0.5)).alias(f"m{i}") for i in range(d)))
    start = [1 / (4 * (s * PARTS) ** 2) if i == j else 0.0 for i, s in enumerate(LEAST_SPREAD) for j in range(d)]
    model = medians.select("pool", F.array(*(f"m{i}" for i in range(d))).alias("center"), F.array(*map(F.lit, start)).alias("inverse"))
    for _ in range(STEPS):
        model = staged(model, "usual-statistics")
        far = rows.join(broadcast_if_small(model), "pool").withColumn("far", F.round(32 * F.log2(1 + _distance())).cast("int"))
        reach = staged(far.groupBy("pool").agg(F.percentile("far", F.lit(CORE)).alias("reach")), "core-reach")
        core = far.join(broadcast_if_small(reach), "pool").where("far <= ceil(reach)")
        sums = F.array(*(F.sum(F.col("x")[i]).cast("double") for i in range(d)))
        products = F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]).cast("double") for i in range(d) for j in range(d)))
        fitted = staged(core.groupBy("pool").agg(F.count(F.lit(1)).alias("n"), sums.alias("s"), products.alias("p")), "core-sums")
        levels = lines.join(broadcast_if_small(fitted), "pool").groupBy(F.col("member").alias("pool")).agg(
            F.sort_array(F.collect_list(F.struct("level", "n", "s", "p"))).alias("levels")
        )
        model = levels.select("pool", refit("levels.n", "levels.s", "levels.p").alias("fit")).select("pool", "fit.*")
    return staged(model, "usual-statistics")


def distance_limit(one_in: float = REJECT_ONE_IN) -> float:
    """Squared distance that one normal row in ``one_in`` exceeds (chi-square quantile, Wilson and Hilferty)."""
    d = len(LEAST_SPREAD)
    return d * (1 - 2 / (9 * d) + NormalDist().inv_cdf(1 - 1 / one_in) * (2 / (9 * d)) ** 0.5) ** 3


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row for each document: its doc_id, statistics, ``base_failed``, ``distance`` and ``kept``.

    Texts under 50 words (NULL has none) or with over half of their words in
    repeated windows fail the base rules and take no part in the estimates.
    The others are kept unless they lie too far from what is usual for their
    language and source; NULL is a language and a source of its own.  Repeated
    rows are judged alike.
    """
    rows = docs.select("doc_id", "lang", "source", statistics("text").alias("stats")).select("doc_id", "lang", "source", "stats.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = staged(rows.withColumn("base_failed", failed).withColumn("x", _transformed()), "text-statistics")
    usual = broadcast_if_small(fit_usual(rows.where("not base_failed").select("lang", "source", "x")))
    judged = rows.withColumn("pool", pools()[-1]).join(usual, "pool", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    kept = ~F.col("base_failed") & (F.col("distance") <= distance_limit())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance"
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics of every document and whether it stays in the corpus."""
    return judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"))

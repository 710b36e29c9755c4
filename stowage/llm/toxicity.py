"""Toxicity scores from a chain of linear classifiers.

Categories are predicted one after the other.  Each has its own logistic
regression over words and parts of words, and also sees the probabilities of
the categories before it.  In training those come from models that didn't see
the row (out-of-fold), so later categories learn from probabilities like the
ones they get for new texts.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.staging import broadcast_if_small, read_table, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Labelled documents that the chain is fitted on, about; chosen by a hash of their ids.
TRAINING_ROWS = 8_000
FOLDS = 4
# Features a category's model uses: those that tell most about it in training.
# With three or six times as many, held-out recall stays the same.
CHOSEN = 300
FEATURE_SPACE = 1 << 20
# Lengths of word beginnings, which inflected and compound words share.
BEGINNINGS = (3, 4, 5, 6)
WORDS = re.compile(r"\w+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese don't put spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]+")
MEMORY = 500_000
# Probability from which a text counts as toxic.
TOXIC = 0.3


def word_features(word: str) -> list[int]:
    """Hashed features of one lower-case word: itself, its beginnings and, in scripts without spaces, its short pieces."""
    from xxhash import xxh32_intdigest

    names = [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]
    if not word.isascii():
        names += {run[i : i + n] for run in UNSPACED.findall(word) for n in (1, 2, 3) for i in range(len(run) - n + 1)}
    return [xxh32_intdigest(n) % FEATURE_SPACE for n in names]


def text_features(text: str | None) -> list[int]:
    return sorted({f for w in set(WORDS.findall((text or "").lower())) for f in word_features(w)})


@dataclass
class Category:
    """One link of the chain: probability = sigmoid(bias + features present + earlier categories)."""

    features: np.ndarray
    weights: np.ndarray  # of the features, then of the earlier categories

    bias: float = 0.0

    def probability(self, present: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """present: rows x features, 0 or 1; earlier: rows x earlier categories."""
        return 1 / (1 + np.exp(-np.clip(np.hstack([present, earlier]) @ self.weights + self.bias, -30, 30)))


class Rows:
    """Feature sets of the training documents, stored one after the other; features of one or two documents are left out."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray):
        common = np.bincount(flat, minlength=FEATURE_SPACE)[flat] > 2
        self.flat = flat[common]
        self.row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[common]
        self.n = len(sizes)

    def present(self, features: np.ndarray) -> np.ndarray:
        column = np.full(FEATURE_SPACE, -1, np.int32)
        column[features] = np.arange(len(features))
        out = np.zeros((self.n, len(features)), np.float32)
        at = column[self.flat]
        out[self.row[at >= 0], at[at >= 0]] = 1
        return out


def _fit(rows: Rows, earlier: np.ndarray, truth: np.ndarray, use: np.ndarray, penalty: float = 0.2, steps: int = 10) -> Category:
    """Logistic regression on the rows in ``use``, by Newton's method."""
    n, positive = use.sum(), truth[use].sum()
    if positive in (0, n):  # nothing to tell apart: the smoothed share of positives
        bias = float(np.log((positive + 0.5) / (n - positive + 0.5))) if n else -30.0
        return Category(np.zeros(0, np.int32), np.zeros(earlier.shape[1]), bias)
    kept = use[rows.row]
    seen = np.bincount(rows.flat[kept], minlength=FEATURE_SPACE)
    hits = np.bincount(rows.flat[kept & (truth == 1)[rows.row]], minlength=FEATURE_SPACE)
    expected = seen * (positive / n)
    gain = np.where(seen >= 3, (hits - expected) ** 2 / (expected + 1), 0)
    best = np.argsort(-gain, kind="stable")[:CHOSEN]
    features = best[gain[best] > 0]
    x = np.hstack([rows.present(features), earlier, np.ones((rows.n, 1), np.float32)])[use].astype(np.float64)
    y, w, ridge = truth[use], np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
    return Category(features.astype(np.int32), w[:-1], float(w[-1]))


def fit_chain(rows: Rows, labels: np.ndarray) -> list[Category]:
    """The chain for ``labels`` (rows x categories; NaN where a label is missing)."""
    chain = []
    earlier, fold = np.zeros((rows.n, 0), np.float32), np.arange(rows.n) % FOLDS
    for truth in labels.T:
        known = ~np.isnan(truth)
        truth = np.nan_to_num(truth)
        held_out = np.zeros(rows.n, np.float32)
        for k in range(FOLDS):
            part = _fit(rows, earlier, truth, known & (fold != k))
            here = fold == k
            held_out[here] = part.probability(rows.present(part.features)[here], earlier[here])
        chain.append(_fit(rows, earlier, truth, known))
        earlier = np.column_stack([earlier, held_out])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int = TRAINING_ROWS) -> list[Category]:
    """Fit the chain on about ``rows`` labelled documents; the bound keeps the fit in the driver's memory."""
    labelled = staged(labels.where(F.coalesce(*(F.col(c) for c in categories)).isNotNull()).select("doc_id", *categories), "labels")
    share = min(1.0, rows / max(labelled.count(), 1))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    sample = labelled.where(draw < share).dropDuplicates(["doc_id"])

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    found = docs.select("doc_id", "text").join(broadcast_if_small(staged(sample, "sample")), "doc_id")
    data = found.select("doc_id", features("text").alias("features"), *(F.col(c).cast("double") for c in categories)).toArrow()
    data = data.sort_by("doc_id").combine_chunks()
    truth = np.column_stack([data[c].to_numpy() for c in categories]).astype(np.float64)
    sets = pa.concat_arrays([pa.array([], data["features"].type), *data["features"].chunks])
    return fit_chain(Rows(sets.flatten().to_numpy(), np.diff(sets.offsets.to_numpy())), truth)


class Scorer:
    """Applies a chain to texts, remembering which features each word has."""

    def __init__(self, chain: Sequence[Category]):
        self.chain, self.words = chain, {}
        self.used = np.unique(np.concatenate([np.zeros(0, np.int32), *(c.features for c in chain)]))
        self.column = {int(f): i for i, f in enumerate(self.used)}
        self.places = [np.searchsorted(self.used, c.features) for c in chain]

    def present(self, text: str | None) -> set[int]:
        if len(self.words) > MEMORY:
            self.words.clear()
        words, known, out = set(WORDS.findall((text or "").lower())), self.words, set()
        for w in words:
            columns = known.get(w)
            if columns is None:
                columns = known[w] = tuple(self.column[f] for f in word_features(w) if f in self.column)
            if columns:
                out.update(columns)
        return out

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        present = np.zeros((len(texts), len(self.used)), np.float32)
        for i, text in enumerate(texts):
            present[i, list(self.present(text))] = 1
        out = np.zeros((len(texts), 0))
        for category, places in zip(self.chain, self.places):
            out = np.column_stack([out, category.probability(present[:, places], out)])
        return out


def score(docs: DataFrame, chain: Sequence[Category], names: Sequence[str]) -> DataFrame:
    """``docs`` with each category's probability in columns ``names``.

    NULL and empty texts have no features and get the chain's base rates.
    Columns of ``docs`` called like one of ``names`` are replaced.
    """

    @F.pandas_udf("array<double>")
    def probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(chain)
        for texts in batches:
            yield pd.Series(list(scorer.probabilities(list(texts))), dtype="object")

    kept = docs.drop(*names)
    scores = "scores"
    while scores in kept.columns:
        scores += "_"
    return kept.withColumn(scores, probabilities("text")).withColumns({n: F.col(scores)[i] for i, n in enumerate(names)}).drop(scores)


def with_toxicity(docs: DataFrame, corpus: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``p_low_quality`` and ``p_toxic`` from a chain fitted on the labelled part of ``corpus``."""
    judged = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return score(docs, train(corpus, judged, ["low_quality", "toxic"]), ["p_low_quality", "p_toxic"])


def score_documents(spark: SparkSession, tables_dir: str, threshold: float = TOXIC) -> DataFrame:
    """Toxicity of every document, learned from the documents with labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, docs, read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= threshold).alias("toxic"))

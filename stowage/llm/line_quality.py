"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either is the line's own shape and
that of the lines beside it (word lengths, capitals, symbols, repetition, none of
which depend on the language), and how readily good and bad lines follow each
other.  The forward-backward algorithm gives each line's probability of being
good; their average, weighted by length, is the text's quality.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.staging import broadcast_if_small, read_table, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Labelled documents that the field is fitted on, about; chosen by a hash of their ids.
TRAINING_ROWS = 8_000
# One document in so many, by the checksum of its id, is never learned from.
HELD_OUT_ONE_IN = 5
# Probability from which a text counts as good.
GOOD = 0.3

SYMBOLS = "#*$%&|<>{}[]\\^~_=+@"
SHAPES = 10
# Each shape's range is cut into this many levels, each with as many of the values that occur in training.
LEVELS = 16
# The line before, the line itself, the line after.
BESIDE = (-1, 0, 1)


def line_shapes(text: str | None) -> np.ndarray:
    """A row for each line with words, its number of characters first; one row of zeros if there is none."""
    out, seen = [], set()
    for line in (text or "").split("\n"):
        words = line.split()
        if not words:
            continue
        n, chars = len(words), len(line)
        out.append((
            chars, n, chars / n, sum(map(str.isupper, words)) / n, sum(map(str.isalpha, words)) / n, sum(map(str.isnumeric, words)) / n,
            len(set(words)) / n, sum(map(line.count, SYMBOLS)) / n, line.count("!") / n, (line.count(".") + line.count(",")) / n, line in seen,
        ))
        seen.add(line)
    return np.array(out or [(0,) * (SHAPES + 1)], np.float32)


class Chains:
    """The lines of several texts, one text after the other."""

    def __init__(self, shapes: Sequence[np.ndarray]):
        self.sizes = np.array([len(s) for s in shapes])
        lines = np.concatenate(shapes)
        self.chars, self.shapes = np.maximum(lines[:, 0], 1).astype(np.float64), lines[:, 1:]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        # Texts by falling length: those that have a line t are the first ones.
        self.order = np.argsort(-self.sizes, kind="stable")
        self.running = np.searchsorted(-self.sizes[self.order], -np.arange(self.sizes.max()), side="left")

    def at(self, t: int) -> np.ndarray:
        """Places of line ``t`` of all texts that have it."""
        return self.starts[self.order[: self.running[t]]] + t


@dataclass
class LineField:
    """Weights of the field; ``edges`` are the upper ends of each shape's levels."""

    edges: np.ndarray
    shape_weights: np.ndarray = field(default_factory=lambda: np.zeros((len(BESIDE), SHAPES, LEVELS)))
    follows: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    bias: float = 0.0
    scale: tuple[float, float] = (1.0, 0.0)

    def levels(self, chains: Chains) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, s) for e, s in zip(self.edges, chains.shapes.T)])

    def evidence(self, chains: Chains, levels: np.ndarray) -> np.ndarray:
        """What the shapes of a line and its neighbours say for good, in log odds."""
        own = [w[np.arange(SHAPES), levels].sum(axis=1) for w in self.shape_weights]
        same = chains.text[1:] == chains.text[:-1]
        total = self.bias + own[1]
        total[1:] += own[0][:-1] * same
        total[:-1] += own[2][1:] * same
        return np.clip(total, -30, 30)

    def marginals(self, chains: Chains, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected share of each pair of neighbours' labels."""
        odds = np.column_stack([np.exp(-np.maximum(evidence, 0)), np.exp(np.minimum(evidence, 0))])
        follows = np.exp(self.follows)
        ahead, behind = odds / odds.sum(axis=1, keepdims=True), np.full_like(odds, 0.5)
        for t in range(1, len(chains.running)):
            at = chains.at(t)
            step = (ahead[at - 1] @ follows) * odds[at]
            ahead[at] = step / step.sum(axis=1, keepdims=True)
        for t in range(len(chains.running) - 1, 0, -1):
            at = chains.at(t)
            step = (odds[at] * behind[at]) @ follows.T
            behind[at - 1] = step / step.sum(axis=1, keepdims=True)
        both = ahead * behind
        later = np.flatnonzero(chains.text[1:] == chains.text[:-1]) + 1
        pairs = ahead[later - 1][:, :, None] * follows * (odds[later] * behind[later])[:, None, :]
        return both[:, 1] / both.sum(axis=1), pairs / pairs.sum(axis=(1, 2), keepdims=True)

    def text_odds(self, chains: Chains) -> np.ndarray:
        """Log odds of the average probability of a text's lines, weighted by length."""
        good, _ = self.marginals(chains, self.evidence(chains, self.levels(chains)))
        share = np.add.reduceat(good * chains.chars, chains.starts) / np.add.reduceat(chains.chars, chains.starts)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def score(self, chains: Chains) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] * self.text_odds(chains) + self.scale[1])))


def fit_field(chains: Chains, good: np.ndarray, steps: int = 80, rate: float = 0.1, penalty: float = 1e-4) -> LineField:
    """Fit the field by gradient steps (Adam); a text's label holds for its lines, and texts weigh alike."""
    model = LineField(np.array([np.quantile(np.unique(s), np.arange(LEVELS - 1) / (LEVELS - 1)) for s in chains.shapes.T]))
    levels, truth = model.levels(chains), good[chains.text]
    weight = 1 / (chains.sizes[chains.text] * len(good))
    same = chains.text[1:] == chains.text[:-1]
    later = np.flatnonzero(same) + 1
    labels = truth[later].astype(int)
    cells = levels + np.arange(SHAPES) * LEVELS
    parts = [model.shape_weights, model.follows, np.zeros(1)]
    speed, size = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        p, pairs = model.marginals(chains, model.evidence(chains, levels))
        off = (truth - p) * weight
        before, after = np.append(off[1:] * same, 0), np.insert(off[:-1] * same, 0, 0)
        slopes = [np.bincount(cells.ravel(), np.repeat(o, SHAPES), SHAPES * LEVELS) for o in (before, off, after)]
        pair_off = -pairs * weight[later][:, None, None]
        pair_off[np.arange(len(later)), labels, labels] += weight[later]
        for i, slope in enumerate([np.reshape(slopes, parts[0].shape), pair_off.sum(axis=0), np.array([off.sum()])]):
            slope = slope - penalty * parts[i]
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            size[i] = 0.99 * size[i] + 0.01 * slope**2
            parts[i] += rate * speed[i] / (1 - 0.9**step) / (np.sqrt(size[i] / (1 - 0.99**step)) + 1e-8)
        model.bias = float(parts[2][0])
    model.scale = _scale(model.text_odds(chains), good)
    return model


def _scale(odds: np.ndarray, good: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Slope and offset that turn ``odds`` into probabilities of the label (logistic regression by Newton's method)."""
    x, w = np.column_stack([odds, np.ones_like(odds)]), np.array([0.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - good) + 1e-2 * w)
    return float(w[0]), float(w[1])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LineField:
    """Fit the field on about ``rows`` labelled documents; the bound keeps the fit in the driver's memory.

    ``labels`` has doc_id and quality (1: good, 0: bad; others are left out).
    Without any label every text gets the same score.
    """
    labelled = staged(labels.where("quality in (0, 1)").select("doc_id", "quality"), "quality-labels")
    share = min(1.0, rows / max(labelled.count(), 1))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("line quality")), 11) / F.lit(float(1 << 53))
    sample = broadcast_if_small(staged(labelled.where(draw < share).dropDuplicates(["doc_id"]), "quality-sample"))

    @F.pandas_udf("array<float>")
    def shapes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: line_shapes(t).ravel())

    data = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "quality", shapes("text").alias("shapes")).toArrow().sort_by("doc_id")
    if not len(data):
        return LineField(np.zeros((SHAPES, LEVELS - 1)))
    lines = [s.values.to_numpy().reshape(-1, SHAPES + 1) for s in data["shapes"]]
    return fit_field(Chains(lines), data["quality"].to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, model: LineField, name: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good in column ``name``, which is replaced if it exists.

    NULL, empty and blank texts are scored as one line without words.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(Chains([line_shapes(t) for t in texts])) if len(texts) else [], dtype="float64")

    return docs.withColumn(name, score("text"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for judging the scores; NULL ids are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0, F.lit(True))


def score_documents(spark: SparkSession, tables_dir: str, threshold: float = GOOD) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

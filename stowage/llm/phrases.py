"""Collocations: phrases whose words occur together far more often than apart.

Tasks count phrases in a trie of word ids that is one or two words deep; below
it, hash containers map the rest of a phrase to its count.  A container that
grows too large bursts into one for each next word.  When a task holds too many
phrases, whole subtrees leave it as sorted runs, which Spark merges by the
phrases' first two words.

Pairs are counted first.  A longer phrase can only be frequent if all pairs in it
are, so the second pass skips phrases with a pair that a filter of fixed size
rules out.  The filter never rules out a frequent pair: counts are exact.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.llm.staging import broadcast_if_small, read_table, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_COUNT = 30
LONGEST = 4
TOP = 2000
# A phrase goes if a longer one stands for at least this share of its occurrences.
COVERED_PERCENT = 80
NO_LANGUAGE = "und"

# Ends of pieces become line feeds, tabs become blanks and A-Z become a-z.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
FOLDED = bytes(10 if c in PIECE_ENDS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))

ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
# Phrases that a task holds before it writes some out, and those of a container before it bursts.
HELD_PHRASES = 1_200_000
CONTAINER = 20_000
# Words looked at together.
SLICE = 500_000
# Size of the filter for frequent pairs: 8 MiB, however many there are.
FILTER_BITS = 26


class WordIds(dict):
    """Numbers words from 1 in the order they are met; 0 ends a piece."""

    def __init__(self):
        super().__init__({b"\n": 0})
        self.words = [b""]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number


class PhraseTrie:
    """Counts of phrases by language, in hash containers under the ids of their first words.

    A phrase is its language's number and up to four word ids, 0 where it has
    no further word.  Containers are keyed by language, first word and, once
    burst, second word.
    """

    def __init__(self):
        self.containers: dict[int, dict[int, int]] = defaultdict(dict)
        self.burst = np.zeros(0, np.int64)

    def add(self, language: int, words: np.ndarray) -> None:
        """Count phrases given as rows of four word ids."""
        head = (language << 2 * ID_BITS) + (words[:, 0] << ID_BITS)
        rest = (words[:, 1] << 2 * ID_BITS) + (words[:, 2] << ID_BITS) + words[:, 3]
        if len(self.burst):
            deeper = np.isin(head, self.burst)
            head = np.where(deeper, head + words[:, 1], head)
            rest = np.where(deeper, rest & (1 << 2 * ID_BITS) - 1, rest)
        order = np.lexsort((rest, head))
        head, rest = head[order], rest[order]
        first = np.flatnonzero(np.append(True, (head[1:] != head[:-1]) | (rest[1:] != rest[:-1]))[: len(head)])
        containers = self.containers
        for h, r, n in zip(head[first].tolist(), rest[first].tolist(), np.diff(first, append=len(head)).tolist()):
            container = containers[h]
            container[r] = container.get(r, 0) + n

    def burst_large(self) -> None:
        """Split containers of one first word that hold many longer phrases."""
        large = [h for h, c in self.containers.items() if len(c) > CONTAINER and not h & ID_MASK and next(iter(c)) & (1 << 2 * ID_BITS) - 1]
        for h in large:
            for rest, count in self.containers.pop(h).items():
                self.containers[h + (rest >> 2 * ID_BITS)][rest & (1 << 2 * ID_BITS) - 1] = count
        self.burst = np.concatenate([self.burst, np.array(large, np.int64)])

    def take(self, words: list[bytes], languages: list[str], keep: int) -> Iterator[pa.RecordBatch]:
        """Remove the largest subtrees until ``keep`` phrases are left; they leave as sorted runs."""
        held, chosen = sum(map(len, self.containers.values())), list(self.containers)
        if keep:
            chosen.sort(key=lambda h: -len(self.containers[h]))
            left = held - np.cumsum([len(self.containers[h]) for h in chosen])
            chosen = chosen[: int(np.searchsorted(-left, -keep)) + 1]
        named = sorted((h >> 2 * ID_BITS, b" ".join([words[i] for i in ((h >> ID_BITS) & ID_MASK, h & ID_MASK) if i]) + b" ", h) for h in chosen)
        for language, heads in groupby(named, key=itemgetter(0)):
            phrases, counts = [], []
            for _, head, h in heads:
                container = self.containers.pop(h)
                for ids in sorted(container) if len(container) > 1 else container:
                    last = ids >> 2 * ID_BITS
                    if ids == last << 2 * ID_BITS:
                        phrases.append(head + words[last])
                    else:
                        phrases.append(head + b" ".join([words[i] for i in (last, (ids >> ID_BITS) & ID_MASK, ids & ID_MASK) if i]))
                    counts.append(container[ids])
                if len(phrases) > SLICE:
                    yield as_batch(languages[language], phrases, counts)
                    phrases, counts = [], []
            yield as_batch(languages[language], phrases, counts)


def as_batch(language: str, phrases: list[bytes], counts: list[int]) -> pa.RecordBatch:
    languages = pa.repeat(pa.scalar(language, pa.string()), len(phrases))
    return pa.record_batch([languages, pa.array(phrases, pa.binary()), pa.array(counts, pa.int64())], ["lang", "phrase", "a"])


def pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Each pair's place in the filter, from the words' hashes."""
    with np.errstate(over="ignore"):
        mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second * np.uint64(0xC2B2AE3D27D4EB4F))
        return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)) >> np.uint64(64 - FILTER_BITS)


def word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def windows(ids: np.ndarray, size: int, usable: np.ndarray) -> np.ndarray:
    """Rows of four word ids for each run of ``size`` words in a piece whose pairs are all usable."""
    n = len(ids) - size + 1
    if n <= 0:
        return np.zeros((0, LONGEST), np.int64)
    good = ids[:n] > 0
    for i in range(size - 1):
        good &= usable[i : i + n]
    at = np.flatnonzero(good)
    return np.column_stack([ids[at + i] if i < size else np.zeros(len(at), np.int64) for i in range(LONGEST)])


def sliced(texts: Iterator[tuple[str, bytes | None]], ids: WordIds) -> Iterator[tuple[str, np.ndarray]]:
    """Word ids of many texts of one language at a time, with 0 after each piece."""
    waiting: dict[str, list[int]] = defaultdict(list)
    for language, text in texts:
        found = waiting[language]
        found += map(ids.__getitem__, filter(None, (text or b"").translate(FOLDED).replace(b"\n", b" \n ").split(b" ")))
        found.append(0)
        if len(found) > SLICE:
            yield language, np.array(waiting.pop(language), np.int64)
    for language, found in waiting.items():
        yield language, np.array(found, np.int64)


def phrase_runs(docs: DataFrame, sizes: range, frequent_pairs: np.ndarray | None = None) -> DataFrame:
    """Runs (lang, phrase, a) that together hold the count of each phrase of one of ``sizes``.

    Without ``frequent_pairs`` they also hold those of single words and, as the
    phrase of no words, of all words.
    """
    shared = None if frequent_pairs is None else docs.sparkSession.sparkContext.broadcast(frequent_pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = None if shared is None else shared.value
        trie, ids, hashes, languages, new = PhraseTrie(), WordIds(), np.zeros(0, np.uint64), {}, 0
        seen: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(0, np.int64))

        def words_seen() -> Iterator[pa.RecordBatch]:
            for language, times in seen.items():
                at = np.flatnonzero(times[1:]) + 1
                yield as_batch(language, [b"", *(ids.words[i] for i in at)], [int(times[1:].sum()), *times[at].tolist()])
            seen.clear()

        for batch in batches:
            for language, found in sliced(zip(batch["lang"].to_pylist(), (t.as_py() for t in batch["text"])), ids):
                number = languages.setdefault(language, len(languages))
                usable = (found[:-1] > 0) & (found[1:] > 0)
                if pairs is not None:
                    hashes = np.concatenate([hashes, word_hashes(ids.words[len(hashes) :])])
                    at = pair_places(hashes[found[:-1]], hashes[found[1:]]).astype(np.int64)
                    usable &= (pairs[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
                else:
                    times = np.bincount(found, minlength=len(seen[language]))
                    times[: len(seen[language])] += seen[language]
                    seen[language] = times
                for size in sizes:
                    some = windows(found, size, usable)
                    trie.add(number, some)
                    new += len(some)
                if new > HELD_PHRASES // 2:  # no more than so many can have been added
                    new = 0
                    trie.burst_large()
                    if sum(map(len, trie.containers.values())) > HELD_PHRASES // 2:
                        yield from trie.take(ids.words, list(languages), HELD_PHRASES // 4)
            if len(ids.words) > ID_MASK // 2:
                yield from words_seen()
                yield from trie.take(ids.words, list(languages), 0)
                trie, ids, hashes = PhraseTrie(), WordIds(), np.zeros(0, np.uint64)
        yield from words_seen()
        yield from trie.take(ids.words, list(languages), 0)

    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "lang string, phrase binary, a long")


def merge_runs(runs: DataFrame, least: int, longer: bool = False) -> DataFrame:
    """Total count of each phrase that has at least ``least``, merged by the phrases' first two words.

    ``longer`` says that phrases have more than these.
    """
    runs = runs.select("lang", F.col("phrase").cast("string").alias("phrase"), "a")
    runs = runs.withColumn("head", F.substring_index("phrase", " ", 2) if longer else F.lit(None)).repartition("lang", "head" if longer else "phrase")
    merged = runs.groupBy("lang", "head", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    return merged.select("lang", "phrase", "a", F.when(F.col("phrase") == "", 0).otherwise(F.regexp_count("phrase", F.lit(" ")) + 1).alias("size"))


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bits of the places of ``pairs``, as bytes; of the same size for any number of pairs."""

    @F.pandas_udf("long")
    def place(phrases):
        import pandas as pd

        halves = [p.encode().split(b" ") for p in phrases]
        return pd.Series(pair_places(*(word_hashes([h[i] for h in halves]) for i in range(2))).astype(np.int64) + 1)

    placed = pairs.select(place("phrase").alias("p")).select(F.bitmap_bucket_number("p").alias("part"), F.bitmap_bit_position("p").alias("bit"))
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in placed.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bits[(row.part - 1) * len(row.bits) :][: len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Rows (lang, phrase, a, size) of all phrases of up to four words that occur ``least`` times or more."""
    docs = docs.select("lang", "text")
    short = staged(merge_runs(phrase_runs(docs, range(2, 3)), least), "word-pairs")
    long = merge_runs(phrase_runs(docs, range(3, LONGEST + 1), pair_filter(short.where("size = 2"))), least, longer=True)
    return short.union(staged(long, "longer-phrases"))


def _wide(count: str) -> Column:
    return F.col(count).cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language, by how much of their parts' occurrences they make up.

    A phrase of 2 to 4 words is scored at its weakest cut into two parts:
    2,000,000 times its count, divided by the sum of the parts' counts.  Phrases
    that mostly occur inside a longer one are left out.  Words are lower-cased
    (A-Z) and phrases don't cross punctuation or lines.  NULL and empty texts have
    no words, a NULL language is ``und``, and repeated rows count each time.
    """
    counts = count_phrases(docs, least)
    phrases, parts = counts.where("size > 1"), broadcast_if_small(counts.where("size between 1 and 3").select("lang", "phrase", "a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    cuts = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    words = F.split("phrase", " ")
    inner = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    longer = phrases.where("size > 2").withColumn("words", words).select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    covered = 100 * _wide("within") >= COVERED_PERCENT * _wide("a")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))

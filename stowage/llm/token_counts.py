"""Token counts of whole texts under a byte-level BPE vocabulary.

Most words of a text are single tokens.  Before the job starts, every
vocabulary string is encoded on its own; those that come back as one token are
proven shortcuts.  Tasks split texts into pre-tokens, count shortcuts directly
and merge only the pre-tokens that are left, each once per task.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.staging import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The vocabulary's published split into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters on whose classes all Unicode versions agree.  Texts with others are
# split by the tokenizer itself, whose tables may be older than the regex module's.
SETTLED = r"[\x00-ԯ‐-‧‰-⁞€]*"
# Pre-tokens remembered by a task, and pre-tokens of a long text held at once.
MEMORY = 300_000
SLICE = 200_000


def whole_tokens(tokenizer) -> set[str]:
    """Strings that the tokenizer encodes as exactly one token when they stand alone."""
    words = sorted({tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())})
    return {w for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False)) if len(e) == 1}


class TokenCounter:
    """Counts a text's tokens as the tokenizer would, without encoding it whole."""

    def __init__(self, definition: str, shortcuts: set[str]):
        import regex
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        added = json.loads(definition).get("added_tokens", [])
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.shortcuts = shortcuts
        self.known = dict.fromkeys(shortcuts, 1)
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.words, self.settled = regex.compile(PRE_TOKEN), regex.compile(SETTLED)

    def pre_tokens(self, text: str) -> Iterator[str]:
        if self.settled.fullmatch(text):
            return (m.group() for m in self.words.finditer(text)) if len(text) > SLICE else iter(self.words.findall(text))
        return (text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            words = self.pre_tokens(part)
            while some := list(islice(words, SLICE)):
                if len(self.known) > MEMORY + len(self.shortcuts):
                    self.known = dict.fromkeys(self.shortcuts, 1)
                if rest := list(set(some).difference(self.known)):
                    merged = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
                    self.known.update(zip(rest, map(len, merged)))
                total += sum(map(self.known.__getitem__, some))
        return total


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in column ``name``.

    Begin and end tokens are not added; the names of special tokens inside a
    text count as those tokens.  NULL and empty texts have none.  A column
    called ``name`` is replaced.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    # Both are bounded by the vocabulary's size.
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(name, tokens(F.col(text)))


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a ``limit`` of tokens.

    ``tokenizer_dir`` holds byte_bpe_50k.json; by default TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), f"{folder}/byte_bpe_50k.json")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

"""Benchmark passages inside training texts, found with a positional inverted index.

The index holds where the telling terms of the benchmark stand in the training
texts.  A phrase is looked up through its two rarest terms: their position lists,
shifted by the terms' offsets in the phrase, meet where the phrase may stand.
The words there are then compared.  Where the shifted lists only come close, the
benchmark item counts as a proximity match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.staging import broadcast_if_small, free_name, read_table, staged

# Letters and digits; every character outside ASCII counts as a letter.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASE_WORDS = 10
# How many words two rare terms may be off their distance in a proximity match.
SLACK = 4

KEY = ["text_hash", "text_check"]


def terms(text: Column) -> Column:
    """A text's terms in order, ASCII letters in lower case; none for NULL."""
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)), F.array().cast("array<string>"))


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias(KEY[0]), F.hash(text).alias(KEY[1])]


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Rows (item, body, words): each item's terms once, ``body`` telling apart texts with equal ids."""
    words = terms(F.col("text"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("words")).where(F.size("words") > 0)
    return items.distinct().select("item", F.xxhash64("words").alias("body"), "words")


def rarest_pairs(items: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """For each phrase, its two rarest terms in the training texts and where they stand in the item.

    A phrase is a run of ``words`` terms, or a shorter item whole.  Terms that no
    text has are passed over: the phrase can't occur then, but a copy with those
    words changed can.  Phrases left with one place of many are left out.
    """
    placed = staged(items.select("item", "body", F.size("words").alias("size"), F.posexplode("words").alias("at", "term")), "benchmark-terms")
    vocabulary = staged(placed.select("term").distinct(), "benchmark-vocabulary")
    found = docs.select(F.explode(terms(F.col("text"))).alias("term")).join(broadcast_if_small(vocabulary), "term")
    counts = staged(found.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term-counts")
    starts = F.sequence(F.greatest(F.col("at") - words + 1, F.lit(0)), F.least(F.col("at"), F.greatest(F.col("size") - words, F.lit(0))))
    ranked = placed.join(broadcast_if_small(counts), "term").withColumn("start", F.explode(starts)).groupBy("item", "body", "start", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "at", "term"))).alias("terms")
    )
    first, second = F.element_at("terms", 1), F.element_at("terms", F.least(F.size("terms"), F.lit(2)))
    return ranked.where((F.size("terms") > 1) | (F.least("size", F.lit(words)) == 1)).select(
        "item", "body", first["term"].alias("term"), first["at"].alias("at"), second["term"].alias("other"), (second["at"] - first["at"]).alias("ahead")
    ).distinct()


def store_postings(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The index: rows (text_hash, text_check, term, position) for the terms given, once per distinct text."""
    placed = docs.select(*_text_key(F.col("text")), F.posexplode(terms(F.col("text"))).alias("position", "term"))
    return staged(placed.join(broadcast_if_small(vocabulary), "term").select(*KEY, "term", "position").distinct(), "postings")


def aligned(postings: DataFrame, pairs: DataFrame, slack: int) -> DataFrame:
    """Rows (text key, item, body, shift, off): where an item would start in a text for its rare terms to meet.

    ``off`` is how far the second term is from its place.  Position cells as
    wide as the slack keep a term that fills a text from meeting itself everywhere.
    Two terms need two places, also when they are the same word.
    """
    cell = 2 * slack + 1
    first = postings.join(broadcast_if_small(pairs), "term").select(
        *KEY, "item", "body", (F.col("position") - F.col("at")).alias("shift"), F.col("other").alias("term"),
        F.col("position").alias("origin"), (F.col("position") + F.col("ahead")).alias("due"),
    )
    cells = F.array_distinct(F.array(F.floor((F.col("due") - slack) / cell), F.floor((F.col("due") + slack) / cell)))
    second = postings.withColumn("cell", F.floor(F.col("position") / cell))
    met = first.withColumn("cell", F.explode(cells)).join(second, [*KEY, "term", "cell"]).where("position <> origin or due = origin")
    return met.withColumn("off", F.abs(F.col("position") - F.col("due"))).where(F.col("off") <= slack).groupBy(*KEY, "item", "body", "shift").agg(F.min("off").alias("off"))


def matched_texts(docs: DataFrame, benchmark: DataFrame, words: int = PHRASE_WORDS, slack: int = SLACK) -> DataFrame:
    """One row for each distinct text with matches: its key, n_hit, items and near_items.

    ``n_hit`` counts the text's words inside any phrase of the benchmark,
    ``items`` lists the items with such a phrase and ``near_items`` those with a
    proximity match only.
    """
    items = staged(benchmark_items(benchmark), "benchmark-items")
    pairs = staged(rarest_pairs(items, docs, words), "rarest-pairs")
    rare = staged(pairs.select("term").union(pairs.select("other")).distinct(), "rare-terms")
    places = staged(aligned(store_postings(docs, rare), pairs, slack), "aligned")
    exact = places.where("off = 0")
    keyed = docs.select("text", *_text_key(F.col("text")))
    texts = keyed.join(broadcast_if_small(staged(exact.select(*KEY).distinct(), "matched-keys")), KEY, "left_semi")
    texts = staged(texts.groupBy(*KEY).agg(F.any_value("text").alias("text")).select(*KEY, terms(F.col("text")).alias("text_words")), "matched-texts")
    same = "transform(sequence(0, size(words) - 1), i -> if(coalesce(get(text_words, shift + i) = get(words, i), false), '1', '0'))"
    compared = exact.join(broadcast_if_small(items), ["item", "body"]).join(texts, KEY).selectExpr(
        *KEY, "item", "shift", f"least(size(words), {words}) as run", "size(words) as size", f"binary(array_join({same}, '')) as same"
    )
    starts = compared.selectExpr("*", "explode(filter(sequence(0, size - run), k -> substring(same, k + 1, run) = binary(repeat('1', run)))) as start")
    hits = starts.selectExpr(*KEY, "item", "shift + start as first", "run").distinct()
    hits = staged(hits, "phrase-hits")
    covered = hits.selectExpr(*KEY, "explode(sequence(first, first + run - 1)) as position").distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_hit"))
    whole = hits.groupBy(*KEY).agg(F.array_sort(F.collect_set("item")).alias("items"))
    close = places.groupBy(*KEY).agg(F.collect_set("item").alias("close"))
    none = F.array().cast("array<string>")
    return close.join(covered.join(whole, KEY), KEY, "left").select(
        *KEY, F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.array_sort(F.array_except("close", F.coalesce("items", none))).alias("near_items"),
    )


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, words: int = PHRASE_WORDS, slack: int = SLACK) -> DataFrame:
    """``docs`` with ``n_hit``, ``items`` and ``near_items`` (see matched_texts).

    A phrase is ``words`` consecutive terms of an item, or the whole of a
    shorter one.  NULL and empty texts and items match nothing; equal texts get
    equal results; an item without id is listed as the empty string.  Columns
    of ``docs`` with the names above are replaced.
    """
    kept = docs.drop("n_hit", "items", "near_items")
    matched = staged(matched_texts(kept, benchmark, words, slack), "matches")
    names = [free_name(kept.columns, k) for k in KEY]
    keyed = kept.select("*", *(k.alias(n) for k, n in zip(_text_key(F.col("text")), names)))
    found = matched.withColumnsRenamed(dict(zip(KEY, names)))
    none = F.array().cast("array<string>")
    return keyed.join(broadcast_if_small(found), names, "left").drop(*names).withColumns(
        {"n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"), "items": F.coalesce("items", none), "near_items": F.coalesce("near_items", none)}
    )


def check_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(TERM)), F.lit(0)).cast("long")
    return found.select(
        "doc_id", n_words.alias("n_words"), "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )

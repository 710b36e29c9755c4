"""The whole pipeline on small documents made up for the test."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, size int, Target string, items array<string>, p_toxic double, copies long, n_hit string"


def prose(seed, n=80):
    r = random.Random(seed)
    return " ".join(f"{r.choice('alpha beta gamma delta omega sigma'.split())}{r.randrange(400)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    asked = prose(999, 30)
    texts = [prose(i) for i in range(60)] + [prose(i) + " vile" for i in range(100, 130)] + [f"{prose(200)} {asked} {prose(201)}", None, "", prose(3)]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, i, None if i % 2 else "x", [str(i)], i / 2, None, "h") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, None, None, None, None, None, None, None, None)]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("vile" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", asked)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_drop_what_they_should_and_change_no_column(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    given = {repr(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, tables).cache()
        assert {repr(r) for r in docs.select(*before.columns).collect()} <= given, name
        texts = [r.text or "" for r in docs.select("text").collect()]
        if name == "toxicity":
            assert not any("vile" in t for t in texts) and len(texts) >= 60
        if name == "near duplicates":
            assert len(texts) == len(set(texts)) and len(texts) >= 60
        if name == "benchmark text":
            assert not any(prose(999, 30) in t for t in texts) and len(texts) >= 60
    assert docs.columns[-2:] == ["shard", "slot"] and docs.count() > 0


def test_an_empty_table_stays_empty(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0

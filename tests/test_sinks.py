import datetime as dt
import glob
import os

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from stowage.operators.columns import StampError, partitions_last, resolve_stamps, stamp
from stowage.operators.merge import merge_coalesce
from stowage.plans import loads, merges
from stowage.session import Workspace
from stowage.sinks import tables

SCHEMA = "k int, v string, p string"


def _table(spark, ws, name, rows, parts=()):
    t = ws.table(name)
    tables.create_from(spark.createDataFrame(rows, SCHEMA), t, list(parts))
    return t


def _files(spark, table, part):
    loc = tables.table_location(spark, table).replace("file:", "")
    return sorted((f, os.path.getmtime(f)) for f in glob.glob(f"{loc}/{part}/*"))


def test_failed_replace_keeps_old_rows(spark):
    ws = Workspace(spark, "t_fail")
    t = _table(spark, ws, "t", [(1, "a", "x")])
    bad = spark.createDataFrame([("oops", "b", "y")], "k string, v string, p string").select(
        F.col("k").cast("int").alias("k"), "v", "p"
    )
    with pytest.raises(Exception):
        tables.replace_contents(bad, t, ws.dir("versions"))
    assert_same_rows(spark.table(t).collect(), [(1, "a", "x")])


def test_append_matches_columns_by_name(spark):
    ws = Workspace(spark, "t_append")
    t = _table(spark, ws, "t", [(1, "a", "x")])
    tables.append(spark.createDataFrame([("y", "b", 2)], "p string, v string, k int"), t)
    assert_same_rows(spark.table(t).collect(), [(1, "a", "x"), (2, "b", "y")])


def test_dynamic_overwrite_keeps_other_partitions(spark):
    ws = Workspace(spark, "t_dyn")
    t = _table(spark, ws, "t", [(1, "a", "x"), (2, "b", "y")], ["p"])
    before = _files(spark, t, "p=y")
    tables.overwrite_partitions(spark.createDataFrame([(3, "c", "x")], SCHEMA), t)
    assert_same_rows(spark.table(t).collect(), [(3, "c", "x"), (2, "b", "y")])
    assert _files(spark, t, "p=y") == before


def test_partitions_last_and_stamps(spark):
    df = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    assert partitions_last(df, ["k"]).columns == ["v", "p", "k"]
    when = dt.datetime(2017, 3, 27, 10, 11, 12, 45000)
    got = resolve_stamps(
        [["a", "daily"], ["b", "D{yyyyMMdd}"], ["c", "D{yyyy-MM-dd HH}"], ["d", "E{REGION}"], ["e", "x_D{yyyy}"],
         ["f", "D{S}"]],
        when, {"REGION": "emea"},
    )
    assert got == [("a", "daily"), ("b", "20170327"), ("c", "2017-03-27 10"), ("d", "emea"), ("e", "x_D{yyyy}"), ("f", "45")]
    with pytest.raises(StampError):
        resolve_stamps([["d", "E{UNSET}"]], when, {})
    with pytest.raises(StampError):
        resolve_stamps([["only-one"]], when, {})
    assert stamp(df, [("v", "z")]).columns == ["k", "v", "p"]


def test_partitioned_upsert_equals_cellwise_merge(spark, small_dir):
    got = loads.ingest_partitioned_upsert(spark, small_dir)
    expected = merges.merge_coalesce(spark, small_dir).withColumn("region", F.nullif("region", F.lit("")))
    assert_same_rows(got.collect(), expected.collect())


def test_json_upsert_keeps_columns_the_source_lacks(spark, small_dir):
    got = loads.ingest_json_upsert(spark, small_dir)
    from stowage.plans.feed import json_changes, landing

    L = landing(spark, small_dir)
    expected = merge_coalesce(L.account_master, json_changes(spark, L), "acct_id")
    assert_same_rows(got.collect(), expected.collect())


def test_stamped_upsert_marks_only_touched_rows(spark, small_dir):
    rows = loads.ingest_stamped_upsert(spark, small_dir).collect()
    days = {r.load_day for r in rows}
    assert "20231231" in days and len(days) == 2

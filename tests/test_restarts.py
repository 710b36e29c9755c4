"""Job descriptions run over real files, and loads that stop and go on.  All rows are made up."""

import dataclasses
import datetime as dt
import json

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from stowage.operators import merge
from stowage.plans import jobs, loads, merges
from stowage.plans.feed import landing
from stowage.session import Workspace
from stowage.sinks import replay
from stowage.streaming import loads as streamed

NOW = dt.datetime(2024, 5, 6)
FIELDS = [{"NAME": "id", "TYPE": "bigint"}, {"NAME": "name", "TYPE": "string"}, {"NAME": "score", "TYPE": "double"}]


def _job(source, **target):
    return jobs.parse_job(json.dumps({"SOURCE": source, "TARGET": {"HIVE_TABLE": "people", **target}}), {})


def _delimited(folder):
    return {"TYPE": "delimitedfile", "DIR_RAW_FILES": f"file://{folder}/day{{1,2}}.csv", "FIELDS": FIELDS, "DELIMITER_RAW": ";", "HEADER": True}


def _documents(folder):
    return {"TYPE": "json", "DIR_RAW_FILES": f"file://{folder}/*.json", "SCHEMA": '{"id":1,"name":"x","score":1.5}'}


@pytest.fixture
def delivered(tmp_path):
    (tmp_path / "day1.csv").write_text("ID;NAME;SCORE\n1;new;\n")
    (tmp_path / "day2.csv").write_text("ID;NAME;SCORE\n3;;oops\n")
    (tmp_path / "day3.csv").write_text("ID;NAME;SCORE\n4;unread;1\n")
    (tmp_path / "a.json").write_text('{"id":1,"name":"new"}\n{"id":3,"score":"oops"}\n{"id":5} tail\n')
    return tmp_path


@pytest.mark.parametrize("source, broken", [(_delimited, []), (_documents, [(None, None, None)])])
def test_jobs_load_real_files(spark, delivered, source, broken):
    ws = Workspace(spark, "jobs")
    table = ws.table("people")
    rows = [(1, "new", None), (3, None, None), *broken]
    append = _job(source(delivered), ACTION="append", CUSTOMPARTITION=[["day", "D{yyyyMMdd}"]])
    jobs.run_job(spark, append, None, NOW, {}, ws.dir("journal"), lambda _: table)
    got = spark.table(table).select("id", "name", "score", "day").collect()
    assert_same_rows(got, [(*r, "20240506") for r in rows])

    stored = ws.table("stored")
    spark.createDataFrame([(1, "old", 1.5), (2, "kept", 2.5)], "id bigint, name string, score double").write.format("orc").saveAsTable(stored)
    update = _job(source(delivered), ACTION="UPDATE", UPDATEKEY="id")
    for _ in range(2):  # the second run of the same id has nothing left to do
        jobs.run_job(spark, update, None, NOW, {}, ws.dir("journal"), lambda _: stored, "daily")
    assert_same_rows(spark.table(stored).collect(), [(1, "new", 1.5), (2, "kept", 2.5), (3, None, None), *broken])


def test_jobs_without_files_name_the_fault(spark, tmp_path):
    with pytest.raises(jobs.JobError, match="no_files"):
        jobs.read_job_source(spark, _job(_documents(tmp_path), ACTION="append"))


def test_a_logged_run_loads_its_files(spark, small_dir):
    L = landing(spark, small_dir)
    runs = first_runs(spark, small_dir)
    for is_update, (run_id, job) in runs.items():
        got = loads.ingest_from_spec(spark, small_dir, run_id)
        rows = jobs.read_job_source(spark, job, L)
        if is_update:
            stored, key, names = L.account_master, job.update_key, L.account_master.columns
            expected = merge.merge_coalesce(stored, rows, key)
            assert_same_rows(got.select(*[c for c in names if c not in dict(job.stamps)]).collect(), expected.select(*[c for c in names if c not in dict(job.stamps)]).collect())
        else:
            assert_same_rows(got.select(*rows.columns).collect(), rows.collect())


def first_runs(spark, tables_dir):
    """The first runnable appending and updating run, with their jobs."""
    from stowage.plans.reports import validate_runs

    specs = {r.job_id: r.spec for r in landing(spark, tables_dir).load_jobs.collect()}
    found = {}
    for r in validate_runs(spark, tables_dir).where("error IS NULL").orderBy("run_id").collect():
        job = jobs.parse_job(specs[r.job_id])
        found.setdefault(job.is_update, (r.run_id, job))
    return found


def test_a_stopped_backfill_goes_on(spark, small_dir, monkeypatch):
    write, written = replay.overwrite_partitions, []

    def stop_at_third(batch, table, **options):
        if len(written) == 2:
            raise InterruptedError
        write(batch, table, **options)
        written.append(table)

    run_id = f"test{dt.datetime.now():%H%M%S%f}"
    with monkeypatch.context() as patch:
        patch.setattr(replay, "overwrite_partitions", stop_at_third)
        with pytest.raises(InterruptedError):
            merges.replay_change_files(spark, small_dir, run_id)
    steps = []
    monkeypatch.setattr(replay, "overwrite_partitions", lambda b, t, **o: (steps.append(1), write(b, t, **o)))
    audit = merges.replay_change_files(spark, small_dir, run_id).collect()
    assert len(steps) == len(audit) - 2
    table = Workspace(spark, "replay_change_files", run_id).table("accounts")
    assert_same_rows(spark.table(table).collect(), merges.merge_latest_wins(spark, small_dir).collect())


def test_a_stopped_stream_batch_is_applied_again(spark, monkeypatch):
    ws = Workspace(spark, "state")
    base = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id bigint, name string, note string")
    order = ", ".join(f"{n} {t.simpleString()}" for n, t in streamed._order_types())
    day = dt.date(2024, 1, 1)

    def change(file_id, key, name, note, batch):
        return (key, name, note, 1, day, NOW, file_id, 1, batch)

    rows = [change(5, 1, "late", None, 0), change(6, 3, "new", None, 0), change(2, 1, "early", "n", 1), change(7, 3, None, "m", 2), change(8, None, "loose", None, 2)]
    log = ws.table("log")
    spark.createDataFrame(rows, f"id bigint, name string, note string, {order}, _batch bigint").write.format("orc").saveAsTable(log)
    state = streamed.LatestWinsState(
        spark, base, "id", log, ws.table("state"), ws.table("result"), ws.table("base"), ["id", "name", "note"], buckets=2
    )
    state.ensure()
    restarted = streamed.LatestWinsState(spark, base, "id", log, ws.table("state"), ws.table("result"), ws.table("base"), ["id", "name", "note"])
    restarted.ensure()
    assert restarted.buckets == 2
    write = streamed.overwrite_partitions
    for batch in range(3):
        for table in (state.state_table, state.result_table):  # stop before either write, then once more from the start
            def stop(df, name, at=table, **options):
                if name == at:
                    raise InterruptedError
                write(df, name, **options)

            with monkeypatch.context() as patch:
                patch.setattr(streamed, "overwrite_partitions", stop)
                with pytest.raises(InterruptedError):
                    state.apply(batch)
        state.apply(batch)
    assert_same_rows(state.result().select("id", "name", "note").collect(), [(1, "late", "n"), (2, "b", "y"), (3, "new", "m"), (None, "loose", None)])


def test_many_tasks_write_the_streamed_upsert(spark):
    ws = Workspace(spark, "many_buckets")
    base = spark.range(100_000).selectExpr("id", "'old' as name")
    order = ", ".join(f"cast(null as {t.simpleString()}) as {n}" for n, t in streamed._order_types())
    log = ws.table("log")
    spark.range(50_000, 150_000).selectExpr("id", "'new' as name", *order.split(", "), "0L as _batch").write.format("orc").saveAsTable(log)
    state = streamed.LatestWinsState(spark, base, "id", log, ws.table("state"), ws.table("result"), ws.table("base"), ["id", "name"])
    state.ensure()
    state.apply(0)
    assert state.buckets == 4
    for table in (state.state_table, state.result_table):
        assert len(spark.table(table).inputFiles()) == 4
    assert {(r.name, r["count"]) for r in state.result().groupBy("name").count().collect()} == {("old", 50_000), ("new", 100_000)}


def test_an_updating_run_stamps_the_rows_it_touches(spark, small_dir, monkeypatch):
    run_id, job = first_runs(spark, small_dir)[True]
    stamped = dataclasses.replace(job, partition=(), stamps=(("load_day", "D{yyyyMMdd}"), ("origin", "core")))
    monkeypatch.setattr(jobs, "parse_job", lambda *_: stamped)
    L = landing(spark, small_dir)
    got = loads.ingest_from_spec(spark, small_dir, run_id)
    pairs = merge.pair_by_key(L.account_master, jobs.read_job_source(spark, stamped, L), "acct_id")
    day = L.load_runs.where(F.col("run_id") == run_id).select(F.date_format("run_time", "yyyyMMdd")).first()[0]
    fresh = F.col(merge.OUTCOME) != merge.KEPT
    expected = pairs.select(*merge.coalesce_columns(L.account_master.columns), F.when(fresh, F.lit(day)), F.when(fresh, F.lit("core")))
    assert_same_rows(got.select(*L.account_master.columns, "load_day", "origin").collect(), expected.collect())


def test_a_backfill_goes_on_after_an_older_file_landed(spark):
    ws = Workspace(spark, "backfill")
    changes = spark.createDataFrame([(f, f * 10) for f in (1, 2, 3, 4)], "file_id bigint, id bigint")
    base = spark.createDataFrame([(10,)], "id bigint")

    def steps(*files):
        return spark.createDataFrame(list(enumerate(files, 1)), "step int, file_id bigint")

    replay.commit_files(spark, changes, steps(2, 4), ws.table("log"))
    late = steps(1, 2, 3, 4)  # files 1 and 3 belong before the applied ones
    replay.commit_files(spark, changes, late, ws.table("log"))
    log = spark.table(ws.table("log"))
    assert_same_rows(log.select("file_id", "id").collect(), changes.collect())
    assert_same_rows(replay.replay_audit(base, log, late, "id").collect(), [(1, 1, 1, 1), (2, 2, 2, 2), (3, 3, 3, 3), (4, 4, 4, 4)])


def test_a_backfill_needs_no_job_for_each_file(spark):
    ws = Workspace(spark, "backfill")
    changes = spark.range(1, 41).select(F.col("id").alias("file_id"), "id")
    steps = spark.range(1, 42).select(F.col("id").alias("step"), F.col("id").alias("file_id"))  # the last file has no rows
    spark.sparkContext.setJobGroup("commits", "commits of 41 files")
    replay.commit_files(spark, changes, steps, ws.table("log"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("commits")) < 20
    assert replay.committed_files(spark, ws.table("log")) == set(range(1, 42))
    assert_same_rows(spark.table(ws.table("log")).select("file_id", "id").collect(), changes.collect())

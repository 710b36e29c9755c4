"""Jobs that keep stored tables in order, compared with row-by-row rules."""

import datetime as dt
import json
import math
from collections import defaultdict

import brute
import pytest
from helpers import assert_same_rows
from test_merges import _ordered_source, _target

from stowage.plans import loads, merges, reports
from stowage.session import Workspace
from stowage.sinks import tables


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, mid_dir, odd_dir):
    return mid_dir if request.param == "sf0.01" else odd_dir


def _same(a, b):
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)


def test_account_history(spark, tables_dir):
    by_key = defaultdict(list)
    for order, row in sorted(_ordered_source(tables_dir), key=lambda x: x[0]):
        if row[0] is not None:
            by_key[row[0]].append((order[1] if order[0] else None, row))
    expected = []
    for key, changes in by_key.items():
        states, now = {}, [None] * 13
        for date, row in changes:
            now = [old if new is None else new for old, new in zip(now, row[1:])]
            states[date] = now
        versions = []
        for date, state in states.items():
            if not versions or not all(map(_same, versions[-1][1], state)):
                versions.append((date, state))
        ends = [v[0] for v in versions[1:]] + [None]
        expected += [(key, date, end, *state) for (date, state), end in zip(versions, ends)]
    assert_same_rows(merges.build_account_history(spark, tables_dir).collect(), expected)


def test_latest_values_into_partitions(spark, tables_dir):
    expected = brute.merge_latest(_target(tables_dir), _ordered_source(tables_dir))
    expected = [(*r[:13], r[13] or None) for r in expected]
    assert_same_rows(loads.upsert_latest_partitioned(spark, tables_dir).collect(), expected)


def test_clean_feeds(spark, tables_dir):
    files = brute.listing(tables_dir)
    start = dt.datetime.min.replace(tzinfo=dt.timezone.utc)

    def order(file_id, line_no, position):
        f = files.get(file_id)
        return (1, f["file_date"], f["landed_at"], file_id, line_no, position) if f else (0, dt.date.min, start, file_id, line_no, position)

    rejected = {r[:2] for r in brute.quarantine(tables_dir)}
    source = [(order(r[0], r[1], 0), r[2:]) for r in brute.scan_typed(tables_dir) if r[:2] not in rejected]
    for r in brute.rows(tables_dir, "json_lines"):
        if not r["line"].strip(" \t\r\n") or brute.json_line_reason(r["line"]):
            continue
        docs = json.loads(r["line"])
        for i, doc in enumerate(docs if isinstance(docs, list) else [docs]):
            acct, active, balance, _, holder, region, status, _, updated = brute.json_doc_row(doc)
            row = (acct, None, None, None, balance, None, None, None, holder, None, updated, active, status, region)
            source.append((order(r["file_id"], r["line_no"], i), row))
    expected = brute.merge_latest(_target(tables_dir), source)
    assert_same_rows(loads.ingest_clean_feeds(spark, tables_dir).collect(), expected)


def _rank(v):
    return (1, 0.0) if isinstance(v, float) and math.isnan(v) else (0, v)


def test_repaired_keys(spark, tables_dir):
    groups, expected = defaultdict(list), []
    for r in _target(tables_dir):
        expected.append(r) if r[0] is None else groups[r[0]].append(r)
    for rows in groups.values():
        best = [max(((r[10] is not None, r[10] or "", _rank(r[i])), r[i]) for r in rows if r[i] is not None)[1] if any(r[i] is not None for r in rows) else None for i in range(14)]
        expected.append(tuple(best))
    assert_same_rows(loads.repair_duplicate_keys(spark, tables_dir).collect(), expected)


def test_load_coverage(spark, tables_dir):
    jobs = {j["job_id"]: j["spec"] for j in brute.rows(tables_dir, "load_jobs")}
    matches = defaultdict(set)
    for job, file in brute.glob_matches(tables_dir):
        matches[job].add(file)
    counts = defaultdict(lambda: [0, 0])
    for _, job, fault in brute.validate_runs(tables_dir):
        target = {} if fault else json.loads(jobs[job]).get("TARGET") or {}
        if target.get("HIVE_TABLE") is not None:
            for file in matches[job]:
                counts[file, target["HIVE_TABLE"].lower()][str(target.get("ACTION")).lower() == "update"] += 1
    loaded = {file for file, _ in counts}
    expected = [(*k, *n) for k, n in counts.items()]
    expected += [(f, None, 0, 0) for f in brute.listing(tables_dir) if f not in loaded]
    assert_same_rows(reports.file_load_coverage(spark, tables_dir).collect(), expected)


def _fragmented(spark):
    """A made-up table with 5 files for region a, 1 for b and 3 without region."""
    ws = Workspace(spark, "compaction")
    table = ws.table("events")
    tables.create_table(spark, table, spark.createDataFrame([], "id int, region string").schema, ["region"])
    for i in range(5):
        rows = [(i, "a"), (i % 2, "a")] + [(i, None)] * (i < 3) + [(i, "b")] * (i == 0)
        spark.createDataFrame(rows, "id int, region string").coalesce(1).write.insertInto(table)
    return table, ws.dir("compactions")

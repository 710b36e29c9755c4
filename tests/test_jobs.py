"""Loading and audit jobs over whole tables against row-by-row versions."""

import json
import math
from collections import Counter

import brute
import pytest
from helpers import assert_same_rows

from stowage.plans import loads, merges, reports

STATUS, REGION = brute.FIELDS.index("status"), brute.FIELDS.index("region")


class Tables:
    def __init__(self, path):
        self.path = path
        self.stored = [tuple(r[f] for f in brute.FIELDS) for r in brute.rows(path, "account_master")]
        self.incoming = [r[2:] for r in brute.scan_typed(path)]

    def merged(self):
        return brute.merge_coalesce(self.stored, self.incoming)

    def pairs(self):
        """(stored, incoming, merged) rows; the side that has no match is None."""
        by_key = {}
        for s in self.incoming:
            by_key.setdefault(s[0], []).append(s)
        keys = {t[0] for t in self.stored}
        for t in self.stored:
            matches = by_key.get(t[0], []) if t[0] is not None else []
            for s in matches:
                yield t, s, tuple(a if b is None else b for a, b in zip(t, s))
            if not matches:
                yield t, None, t
        for s in self.incoming:
            if s[0] is None or s[0] not in keys:
                yield None, s, s


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(request):
    return Tables(request.getfixturevalue(request.param))


def partitioned(rows):
    """Rows as a table partitioned by region returns them: an empty region is NULL."""
    return [(*r[:REGION], r[REGION] or None, *r[REGION + 1 :]) for r in rows]


def comparable(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v


def differs(a, b):
    return comparable(a) != comparable(b)


def test_append_keeps_stored_rows(spark, tables):
    assert_same_rows(loads.sink_append(spark, tables.path).collect(), tables.stored + tables.incoming)


def test_overwrite_leaves_incoming_rows_only(spark, tables):
    assert_same_rows(loads.sink_overwrite(spark, tables.path).collect(), tables.incoming)


def test_dynamic_overwrite_replaces_one_status(spark, tables):
    kept = [r for r in tables.stored if r[STATUS] != "C"]
    new = [r for r in tables.incoming if r[STATUS] == "C"]
    # A batch without rows replaces no partition.
    expected = kept + new if new else tables.stored
    assert_same_rows(loads.sink_dynamic_overwrite(spark, tables.path).collect(), expected)


def test_stamped_rows_share_one_partition(spark, small_dir):
    run = min((r for r in brute.rows(small_dir, "load_runs") if any(e["name"] == "REGION" for e in r["env"])), key=lambda r: r["run_id"])
    region = next(e["value"] for e in run["env"] if e["name"] == "REGION")
    stamps = ("daily", run["run_time"].strftime("%Y%m%d"), region or None)
    got = loads.sink_partition_stamped(spark, small_dir)
    assert got.columns == [*brute.FIELDS, "batch", "load_day", "origin"]
    assert_same_rows(got.collect(), [r + stamps for r in Tables(small_dir).incoming])
    table = got.select("_metadata.file_path").distinct().collect()
    assert len({r.file_path.rsplit("/", 1)[0] for r in table}) == 1


def test_appends_create_their_tables(spark, tables):
    assert_same_rows(loads.ingest_delimited_append(spark, tables.path).collect(), tables.incoming)
    assert_same_rows(loads.ingest_delimited_partitioned_append(spark, tables.path).collect(), partitioned(tables.incoming))


def test_upserts_merge_cell_by_cell(spark, tables):
    merged = tables.merged()
    assert_same_rows(loads.ingest_delimited_upsert(spark, tables.path).collect(), merged)
    assert_same_rows(loads.resume_partitioned_upsert(spark, tables.path).collect(), partitioned(merged))


def test_json_upsert_moves_rows(spark, tables):
    names = ["acct_id", "active", "balance", "geo", "holder", "region", "status", "tags", "updated"]
    documents = [dict(zip(names, r[2:])) for r in brute.scan_json(tables.path)]
    merged = brute.merge_coalesce(tables.stored, [tuple(d.get(f) for f in brute.FIELDS) for d in documents])
    assert_same_rows(loads.ingest_json_partitioned_upsert(spark, tables.path).collect(), partitioned(merged))


def test_stamped_upsert_stamps_touched_rows(spark, tables):
    run = next(r for r in brute.rows(tables.path, "load_runs") if r["run_id"] == 1)
    day = run["run_time"].strftime("%Y%m%d")
    expected = [(*m, "20231231" if s is None else day) for _, s, m in tables.pairs()]
    assert_same_rows(loads.ingest_stamped_upsert(spark, tables.path).collect(), expected)


def test_outer_join_pairs_rows(spark, tables):
    columns = [brute.FIELDS.index(c) for c in ("acct_id", "balance", "status", "region")]
    expected = [tuple(side and side[c] for c in columns for side in (t, s)) for t, s, _ in tables.pairs()]
    assert_same_rows(merges.join_full_outer(spark, tables.path).collect(), expected)


def test_repeated_keys(spark, tables):
    stored, incoming = (Counter(r[0] for r in rows if r[0] is not None) for rows in (tables.stored, tables.incoming))
    expected = [
        (k, stored[k], incoming[k], stored[k] * incoming[k] or stored[k] + incoming[k])
        for k in stored | incoming
        if stored[k] > 1 or incoming[k] > 1
    ]
    assert_same_rows(reports.duplicate_keys_report(spark, tables.path).collect(), expected)


def test_outcomes_of_an_upsert(spark, tables):
    outcomes = Counter()
    for t, s, m in tables.pairs():
        if t is None or s is None:
            outcomes["inserted" if t is None else "kept", False] += 1
        else:
            changed = any(map(differs, t, m))
            outcomes["updated" if changed else "unchanged", t[STATUS] != m[STATUS] or t[REGION] != m[REGION]] += 1
    assert_same_rows(reports.upsert_change_summary(spark, tables.path).collect(), [(*k, n) for k, n in outcomes.items()])


def test_changed_cells(spark, tables):
    changed, kept = Counter(), Counter()
    for t, s, m in tables.pairs():
        if t is not None and s is not None:
            for name, a, b, c in zip(brute.FIELDS, t, s, m):
                changed[name] += differs(a, c)
                kept[name] += b is None and a is not None
    expected = [(f, changed[f], kept[f]) for f in brute.FIELDS if f != "acct_id"]
    assert_same_rows(reports.changed_cells_by_column(spark, tables.path).collect(), expected)


def test_partitions_before_and_after(spark, tables):
    def place(row):
        return row[STATUS], row[REGION] or None

    before = Counter(map(place, tables.stored))
    after, touched = Counter(), set()
    for t, s, m in tables.pairs():
        after[place(m)] += 1
        if s is not None:
            touched |= {place(m)} | ({place(t)} if t else set())
    expected = [(*p, before[p], after[p], p in touched) for p in before | after]
    assert_same_rows(reports.partition_changes(spark, tables.path).collect(), expected)


def ddl(samples):
    """Column type of sample values; None if it has no fields."""
    values = [v for v in samples if v is not None]
    if not values or any(isinstance(v, str) for v in values):
        return "string"
    if all(isinstance(v, bool) for v in values):
        return "boolean"
    if all(isinstance(v, (int, float)) for v in values):
        return "double" if any(isinstance(v, float) for v in values) else "bigint"
    if all(isinstance(v, list) for v in values):
        return f"array<{ddl([x for v in values for x in v])}>"
    fields = columns(values)
    return f"struct<{','.join(f'{n}:{t}' for n, t in fields)}>" if fields else None


def columns(documents):
    names = sorted({n for d in documents for n in d})
    return [(n, t) for n in names if (t := ddl([d.get(n) for d in documents]))]


def test_schemas_of_sample_documents(spark, small_dir):
    expected = []
    for job in brute.rows(small_dir, "load_jobs"):
        source = (brute.spec_of(job["spec"]) or {}).get("SOURCE") or {}
        if source.get("TYPE") != "json" or not isinstance(source.get("SCHEMA"), str):
            continue
        try:
            sample = json.loads(source["SCHEMA"])
        except ValueError:
            continue
        found = columns(sample if isinstance(sample, list) else [sample])
        expected += [(job["job_id"], i, name, kind) for i, (name, kind) in enumerate(found, 1)]
    assert expected
    assert_same_rows(reports.example_schemas(spark, small_dir).collect(), expected)

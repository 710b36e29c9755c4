"""Account questions against row-by-row versions over the same tables."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import brute
import pytest
from helpers import assert_same_rows

from stowage.plans import accounts, merges
from stowage.plans.feed import landing

EARLY, LATE = dt.date.min, dt.date.max


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, mid_dir, odd_dir):
    return {"sf0.01": mid_dir, "odd": odd_dir}[request.param]


@pytest.fixture(scope="module")
def history(spark, tables_dir):
    return [r.asDict() for r in merges.build_account_history(spark, tables_dir).collect()]


def test_overlaps_equal_all_pairs_of_a_holder(spark, tables_dir, history):
    periods, last = defaultdict(list), {}
    for v in sorted(history, key=lambda v: (v["acct_id"], v["valid_from"] or EARLY)):
        holder = (v["holder"] or "").strip(" ").lower() if v["active"] else ""
        start, end = v["valid_from"] or EARLY, v["valid_to"] or LATE
        before = last.get(v["acct_id"])
        if holder and before and before[0] == holder:
            before[1][2] = end
        elif holder:
            before = (holder, [v["acct_id"], start, end])
            periods[holder].append(before[1])
        last[v["acct_id"]] = before if holder else None
    expected = []
    for holder, some in periods.items():
        for (a, s, e), (b, t, f) in combinations(sorted(some), 2):
            if a != b and max(s, t) < min(e, f):
                expected.append((a, b, holder, *(None if d in (EARLY, LATE) else d for d in (max(s, t), min(e, f)))))
    assert expected
    assert_same_rows(accounts.overlapping_accounts(spark, tables_dir).collect(), expected)


def file_order(tables_dir):
    files = {f["file_id"]: (1, f["file_date"], f["landed_at"], f["file_id"]) for f in brute.rows(tables_dir, "landed_files")}
    ids = {r["file_id"] for r in brute.rows(tables_dir, "text_lines")}
    return sorted(ids, key=lambda i: files.get(i, (0, None, None, i)))


def test_totals_equal_a_recount_after_every_load(spark, tables_dir):
    names = brute.FIELDS
    key, at = names.index("acct_id"), [names.index(c) for c in ("status", "region", "balance")]
    table, loose, rows = defaultdict(list), [], defaultdict(list)
    for r in brute.rows(tables_dir, "account_master"):
        (loose if r["acct_id"] is None else table[r["acct_id"]]).append([r[c] for c in ("status", "region", "balance")])
    for r in sorted(brute.scan_typed(tables_dir), key=lambda r: r[1]):
        rows[r[0]].append(r[2:])

    def count():
        out = defaultdict(lambda: [0, 0, Decimal("0.00")])
        for status, region, balance in [*loose, *(r for some in table.values() for r in some)]:
            total = out[status, region or None]
            total[0] += 1
            if balance is not None and math.isfinite(balance) and abs(balance) < 1e20:
                total[1] += 1
                total[2] += Decimal(repr(balance)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return dict(out)

    before, expected = {}, []
    for step, file_id in enumerate([None, *file_order(tables_dir)]):
        for r in rows[file_id]:
            new = [r[i] for i in at]
            if r[key] is None:
                loose.append(new)
                continue
            for old in table[r[key]] or [[None] * 3]:
                old[:] = [o if n is None else n for o, n in zip(old, new)]
                if not table[r[key]]:
                    table[r[key]].append(old)
        now = count()
        for part in {*before, *now}:
            if before.get(part, [0, 0, 0]) != (total := now.get(part, [0, 0, Decimal("0.00")])):
                expected.append((step, file_id, *part, *total))
        before = now
    assert_same_rows(accounts.maintain_partition_totals(spark, tables_dir).collect(), expected)


def test_a_retracted_delivery_leaves_no_trace(spark, tables_dir):
    from stowage.operators.merge import merge_latest
    from stowage.plans.feed import FILE_ORDER

    L = landing(spark, tables_dir)
    bad = accounts.largest_delivery(L)
    others = merges.ordered_changes(L).where(f"file_id <> {bad}")
    expected = merge_latest(L.account_master, others, "acct_id", FILE_ORDER).collect()
    got = accounts.retract_delivery(spark, tables_dir).collect()
    assert_same_rows(got, expected)
    assert len(got) < merges.merge_latest_wins(spark, tables_dir).count()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_all_pairs(spark, tables_dir):
    behind = defaultdict(set)
    for r in merges.merge_latest_wins(spark, tables_dir).select("acct_id", "holder").collect():
        name = re.sub(" +", " ", (r.holder or "").lower().strip(" "))
        if name:
            behind[name] |= {r.acct_id} - {None}
    names, expected = sorted(n for n in behind if 5 <= len(n) < 60), []
    for a, b in combinations(names, 2):
        if abs(len(a) - len(b)) <= 2 and len(set(a) ^ set(b)) <= 4 and 1 <= (n := edits(a, b)) <= (2 if min(len(a), len(b)) >= 10 else 1):
            expected.append((a, b, n, len(behind[a]), len(behind[b])))
    got = accounts.near_holder_names(spark, tables_dir).where("length(name_1) < 58").collect()
    assert_same_rows(got, expected)


def test_near_names_of_all_kinds(spark):
    from stowage.operators.similar import near_names

    # Made-up names: short ones, edits at either end, characters outside the basic plane.
    names = ["abcd", "abce", "abcde", "abcdf", "bcde", "xabcde", "abcdefghij", "bcdefghijk", "abcdefghi", "abcdefghijkl", "ab😀defghij", "cdefghij", "zz" * 3000, "zz" * 3000 + "a"]
    expected = [(a, b, n) for a, b in combinations(sorted(names), 2) if min(len(a), len(b)) >= 5 and abs(len(a) - len(b)) < 3 and len(a) < 99
                and 1 <= (n := edits(a, b)) <= (2 if min(len(a), len(b)) >= 10 else 1)]
    got = near_names(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()
    assert_same_rows(got, [*expected, ("zz" * 3000, "zz" * 3000 + "a", 1)])


def test_drift_equals_ranks_among_all_earlier_values(spark, tables_dir):
    dates = {f["file_id"]: f["file_date"] for f in brute.rows(tables_dir, "landed_files")}
    values = defaultdict(lambda: defaultdict(list))
    for r in brute.scan_typed(tables_dir):
        for field in accounts.DRIFT_FIELDS:
            v = r[2 + brute.FIELDS.index(field)]
            if v is not None and math.isfinite(v):
                values[field][r[0]].append(v)
    got = {(r.field, r.file_id): r for r in accounts.delivery_drift(spark, tables_dir).collect()}
    assert set(got) == {(field, i) for field, files in values.items() for i in files}
    for (field, i), r in got.items():
        own, day = values[field][i], dates.get(i) or EARLY
        assert r.n_values == len(own) and r.median in own
        assert max(sum(v < r.median for v in own), sum(v > r.median for v in own)) <= 0.51 * len(own)
        earlier = [v for j, some in values[field].items() if (dates.get(j) or EARLY) < day for v in some]
        if not earlier:
            assert r.shift is None and not r.drifted
            continue
        shift = (sum(v < r.median for v in earlier) + sum(v == r.median for v in earlier) / 2) / len(earlier)
        assert abs(r.shift - shift) <= 0.02 and r.drifted == (r.shift < 0.25 or r.shift > 0.75)


def test_clustered_table_keeps_rows_and_opens_few_files(spark, tables_dir):
    from stowage.plans import loads
    from stowage.session import Workspace
    from stowage.sinks import clustering, tables

    rows = loads.ingest_delimited_append(spark, tables_dir)
    ws = Workspace(spark, "clustered")
    tables.create_from(rows, ws.table("accounts"))
    clustering.cluster(spark, ws.table("accounts"), accounts.LOOKUPS, ws.dir("versions"))
    after = spark.table(ws.table("accounts"))
    assert_same_rows(after.collect(), rows.collect())
    files = defaultdict(list)
    for r in after.select("_metadata.file_path", *accounts.LOOKUPS).collect():
        files[r[0]].append(r[1:])
    assert 64 <= len(files) <= 128 and max(map(len, files.values())) <= 2 * rows.count() / len(files)
    for i, r in enumerate(clustering.files_read(spark, ws.table("accounts"), accounts.LOOKUPS).collect()):
        held = [[v[i] for v in some if v[i] is not None] for some in files.values()]
        ends = [(min(h), max(h)) for h in held if h]
        opened = [sum(a <= v <= b for a, b in ends) for h in held for v in h]
        assert (r.column_name, r.n_files) == (accounts.LOOKUPS[i], len(files)) and r.files_read == pytest.approx(sum(opened) / len(opened))
        assert r.files_read <= len(files) / 2


def test_proposed_types_fit_the_tokens(spark, tables_dir):
    kinds = {"boolean": ("bool",), "byte": ("int", 8), "tinyint": ("int", 16), "int": ("int", 32), "bigint": ("int", 64), "double": ("double",), "date": ("ts",)}
    sources = {f["file_id"]: f["path"].split("/acct/", 1)[1].split("/")[0] if "/acct/" in f["path"] else None for f in brute.rows(tables_dir, "landed_files")}
    tokens = defaultdict(list)
    for r in brute.scan_delimited(tables_dir):
        for field, token in zip(brute.FIELDS, r[2:]):
            tokens[sources.get(r[0]), field] += [] if token is None else [token]
    expected = []
    for (source, field), some in tokens.items():
        found = ("string", len(some), 0)
        for name, kind in reversed(kinds.items()):
            misfits = sum(brute.convert(t, kind) is None for t in some)
            if some and 100 * misfits <= 5 * len(some):
                found = (name, len(some), misfits)
        expected.append((source, field, *found))
    assert_same_rows(accounts.propose_field_types(spark, tables_dir).collect(), expected)


def test_column_rules_equal_a_search_of_all_sets(spark, tables_dir):
    from stowage.operators import dependencies

    names = ["branch", "tier", "risk", "balance", "active", "status", "region"]
    table = spark.read.parquet(f"{tables_dir}/account_master.parquet").select(*names)
    rows = [tuple("NaN" if v != v else v for v in r) for r in table.collect()]
    expected, held = [], defaultdict(list)
    for size in range(len(names)):
        for x in combinations(range(len(names)), size):
            for a in set(range(len(names))) - set(x):
                if any(h <= set(x) for h in held[a]):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[c] for c in x)][r[a]] += 1
                breaking = sum(sum(g.values()) - max(g.values()) for g in groups.values())
                if breaking <= 0.01 * len(rows):
                    expected.append((x, a, breaking, sum(n for g in groups.values() if (n := sum(g.values())) > 1)))
        for x, a, *_ in expected:
            held[a].append(set(x))
    rules = dependencies.column_rules(table)
    assert sorted(rules) == sorted(expected)
    broken = dependencies.breaking_rows(table, [r[:2] for r in rules]).groupBy("determinant", "dependent").count().collect()
    assert sorted(map(tuple, broken)) == sorted((",".join(names[c] for c in x), names[a], n) for x, a, n, _ in rules if n)


def test_sets_are_counted_where_their_rows_lie(spark):
    """Counts within the tasks that hold a column's equal values are those of grouping all rows for each set."""
    from stowage.operators import dependencies

    # Made up: two columns of many values (one with NULLs and repeats), and two of common ones.
    table = spark.range(3000).selectExpr("id div 2 as a", "nullif(id % 700, 0) as b", "id % 3 as c", "double(id % 2) as d")
    cells = table.select(dependencies._cells(table).alias("cells"))
    homes = dependencies._homes(cells, 3000)
    assert homes == [0, 1]
    rules = [((0,), 1), ((0,), 3), ((1,), 2), ((1, 2), 0), ((0, 1), 2), ((1, 2, 3), 0)]
    counts = dependencies._counts_where_dealt(dependencies._dealt(cells, homes, 3000), dependencies._by_home(rules, homes))
    grouped = dependencies._counts(cells, sorted({tuple(sorted((*x, a))) for x, a in rules}))
    assert counts == {rule: grouped[rule] for rule in rules}
    # Where no column of a set deals out the rows, some exceptions are found, never too many.
    (low,) = dependencies._counts_where_dealt(dependencies._dealt(cells, homes, 3000), dependencies._by_home([((2,), 0)], homes, homes[:1])).values()
    assert 0 < low[0] <= dependencies._counts(cells, [(0, 2)])[(2,), 0][0]

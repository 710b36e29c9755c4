from collections import Counter

import brute
from helpers import assert_same_rows

from stowage.plans import reports


def test_quarantine_matches_row_rules(spark, mid_dir):
    assert_same_rows(reports.quarantine_delimited_rows(spark, mid_dir).collect(), brute.quarantine(mid_dir))


def test_reconciliation_matches_and_balances(spark, mid_dir):
    rows = reports.load_reconciliation(spark, mid_dir).collect()
    assert_same_rows(rows, brute.reconciliation(mid_dir))
    for r in rows:
        assert r.n_lines == r.n_blank + r.n_header + r.n_rows
        assert r.n_malformed <= r.n_rows


def test_header_mismatch_matches(spark, mid_dir):
    assert_same_rows(reports.header_mismatch(spark, mid_dir).collect(), brute.header_mismatch(mid_dir))


def test_cast_failures_match(spark, mid_dir):
    present, failed = Counter(), Counter()
    for fid, no, line, d in brute.data_lines(mid_dir):
        toks = (brute.split_line(line, d) + [None] * 14)[:14]
        for t, f in zip(toks, brute.FIELDS):
            if t is not None:
                present[f] += 1
                if brute.KIND[f][0] != "text" and brute.convert(t, brute.KIND[f]) is None:
                    failed[f] += 1
    expected = [(f, present[f], failed[f]) for f in brute.FIELDS]
    assert_same_rows(reports.cast_failures_by_field(spark, mid_dir).collect(), expected)


def test_json_key_drift_matches(spark, mid_dir):
    assert_same_rows(reports.json_key_drift(spark, mid_dir).collect(), brute.json_key_drift(mid_dir))


def test_quarantine_json_matches_line_rules(spark, mid_dir):
    expected = {}
    for r in brute.rows(mid_dir, "json_lines"):
        if r["line"].strip(" \t\r\n") == "":
            continue
        reason = brute.json_line_reason(r["line"])
        if reason:
            expected[(r["file_id"], r["line_no"], reason, r["line"])] = 1
    assert_same_rows(reports.quarantine_json_lines(spark, mid_dir).collect(), list(expected))


def test_quarantine_json_reasons(spark, mid_dir):
    rows = {(r.file_id, r.line_no): r.reason for r in reports.quarantine_json_lines(spark, mid_dir).collect()}
    seen = set()
    for r in brute.rows(mid_dir, "json_lines"):
        k = (r["file_id"], r["line_no"])
        if r["line"].strip(" \t\r\n") == "" or k in seen:
            continue
        seen.add(k)
        try:
            doc = brute.loads_strict(r["line"])
        except ValueError:
            assert rows.get(k) == "not_json", (k, r["line"][:80])
            continue
        docs = doc if isinstance(doc, list) else [doc]
        keyless = any(
            not isinstance(o, dict) or not isinstance(o.get("acct_id"), int) or isinstance(o.get("acct_id"), bool)
            for o in docs
        )
        if keyless:
            assert rows.get(k) == "no_key", (k, r["line"][:120])
    assert set(rows.values()) <= {"not_json", "no_key", "bad_value"}


def test_profile_counts_exact_nulls_and_close_distincts(spark, mid_dir):
    import math

    typed = brute.scan_typed(mid_dir)
    rows = {r.field: r for r in reports.profile_columns_approx(spark, mid_dir).collect()}
    for i, f in enumerate(brute.FIELDS):
        col = [r[2 + i] for r in typed]
        values = {("NaN" if isinstance(v, float) and math.isnan(v) else v) for v in col if v is not None}
        r = rows[f]
        assert r.n_rows == len(typed)
        assert r.n_null == sum(v is None for v in col)
        exact = len(values)
        if exact < 1000:
            assert r.n_distinct == exact, f
        else:
            assert abs(r.n_distinct - exact) <= 0.05 * exact, f


def test_hot_keys_shares(spark, mid_dir):
    keys = [r[2] for r in brute.scan_typed(mid_dir)]
    total = len(keys)
    counts = Counter(k for k in keys if k is not None)
    got = {r.acct_id: r.share for r in reports.approx_hot_keys(spark, mid_dir).collect()}
    for k, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert abs(got[k] - share) <= 0.001
        if share < 0.005:
            assert k not in got


def test_distinct_keys_by_partition(spark, odd_dir):
    from stowage.plans import merges

    merged = merges.merge_coalesce(spark, odd_dir).collect()
    by = {}
    for r in merged:
        g = (r.status, r.region if r.region != "" else None)
        by.setdefault(g, [0, set()])
        by[g][0] += 1
        if r.acct_id is not None:
            by[g][1].add(r.acct_id)
    got = {(r.status, r.region): (r.n_rows, r.n_keys) for r in reports.approx_distinct_keys_by_partition(spark, odd_dir).collect()}
    assert set(got) == set(by)
    for g, (n, ks) in by.items():
        assert got[g][0] == n
        assert got[g][1] == len(ks) if len(ks) < 1000 else abs(got[g][1] - len(ks)) <= 0.05 * len(ks)


def test_many_small_groups_are_counted_exactly(spark):
    from stowage.operators.profile import distinct_keys_by_group

    rows = spark.range(12000).selectExpr("nullif(id % 4000, 7) as g", "cast(id % 3 as string) as h", "if(id % 5 = 0, null, id div 8000) as k")
    got = {(r.g, r.h): (r.n_rows, r.n_keys) for r in distinct_keys_by_group(rows, ["g", "h"], "k").collect()}
    expected = {}
    for r in rows.collect():
        n, keys = expected.setdefault((r.g, r.h), [0, set()])
        expected[r.g, r.h] = [n + 1, keys | ({r.k} - {None})]
    assert got == {g: (n, len(keys)) for g, (n, keys) in expected.items()}

import datetime as dt

import brute
from helpers import assert_same_rows

from stowage.plans import merges


def _target(d):
    return [tuple(r[f] for f in brute.FIELDS) for r in brute.rows(d, "account_master")]


def _source(d):
    return [r[2:] for r in brute.scan_typed(d)]


def test_merge_coalesce_matches_row_rules(spark, mid_dir):
    expected = brute.merge_coalesce(_target(mid_dir), _source(mid_dir))
    assert_same_rows(merges.merge_coalesce(spark, mid_dir).collect(), expected)


def test_merge_coalesce_on_odd_rows(spark, odd_dir):
    expected = brute.merge_coalesce(_target(odd_dir), _source(odd_dir))
    assert_same_rows(merges.merge_coalesce(spark, odd_dir).collect(), expected)


def test_join_full_outer_row_count(spark, mid_dir):
    expected = brute.merge_coalesce(_target(mid_dir), _source(mid_dir))
    assert merges.join_full_outer(spark, mid_dir).count() == len(expected)


def _ordered_source(d):
    files = brute.listing(d)
    out = []
    for r in brute.scan_typed(d):
        f = files.get(r[0])
        order = (1, f["file_date"], f["landed_at"], r[0], r[1]) if f else (0, dt.date.min, dt.datetime.min.replace(tzinfo=dt.timezone.utc), r[0], r[1])
        out.append((order, r[2:]))
    return out


def test_merge_latest_wins_matches_row_rules(spark, mid_dir):
    expected = brute.merge_latest(_target(mid_dir), _ordered_source(mid_dir))
    assert_same_rows(merges.merge_latest_wins(spark, mid_dir).collect(), expected)


def test_replay_ends_at_latest_wins_and_never_loses_rows(spark, small_dir):
    audit = merges.replay_change_files(spark, small_dir).orderBy("step").collect()
    expected = brute.merge_latest(_target(small_dir), _ordered_source(small_dir))
    assert audit[-1].n_rows == len(expected)
    assert audit[-1].n_keys == len({r[0] for r in expected if r[0] is not None})
    assert all(a.n_rows <= b.n_rows for a, b in zip(audit, audit[1:]))
    assert [a.step for a in audit] == list(range(1, len(audit) + 1))

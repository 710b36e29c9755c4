"""Columns that determine others, up to a few exceptions.

The search goes through sets of columns by size and counts, for each set and
further column, the rows that break the rule.  Sets that contain a determining
one are skipped, so the search ends soon after the first sets that tell nearly
all rows apart.

Rows that agree on a set agree on each of its columns.  The table is therefore
dealt out once for each column of many values, by that column's value, and all
sets that hold the column are counted where the rows lie: nothing more is
shuffled, however many sets there are.  The few sets that have only columns of
common values are grouped by Spark, unless the rows at hand already break too
often: exceptions among some of the rows are exceptions among all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A column with a more common value doesn't deal its rows out well.
COMMON = 0.1
ROWS_A_TASK = 500_000
# Odd, so that multiplying by it loses nothing.
MIX = np.int64(0x1E3779B97F4A7C15)

Rule = tuple[tuple[int, ...], int]


def _cell(df: DataFrame, column: str) -> Column:
    """A cell as a hash; NULL equals NULL, NaN equals NaN and -0.0 equals 0.0."""
    kind = df.schema[column].dataType.typeName()
    return F.xxhash64(F.col(column) + F.lit(0).cast(kind) if kind in ("double", "float") else F.col(column))


def _cells(table: DataFrame) -> Column:
    return F.array(*[_cell(table, c) for c in table.columns])


def _numbers(sets: Sequence[Sequence[int]]) -> str:
    return f"array({', '.join('array(' + ', '.join(map(str, s)) + ')' for s in sets)})"


def _counts(cells: DataFrame, groups: Sequence[tuple[int, ...]]) -> dict[Rule, tuple[int, int]]:
    """For each column of each group: the fewest rows to remove until the others determine it, and the rows that agree on the others."""
    taken = F.expr(f"inline(transform({_numbers(groups)}, g -> named_struct('g', g, 'held', transform(g, c -> cells[c]))))")
    counted = cells.select(taken).groupBy("g", "held").agg(F.count(F.lit(1)).alias("n"))
    split = counted.select("g", "held", "n", F.explode(F.sequence(F.lit(0), F.size("g") - 1)).alias("at"))
    others = split.select("g", "at", "n", F.expr("filter(held, (h, i) -> i <> at)").alias("key"))
    sums = others.groupBy("g", "at", "key").agg(F.sum("n").alias("rows"), F.max("n").alias("most")).groupBy("g", "at").agg(
        F.sum(F.col("rows") - F.col("most")).alias("breaking"), F.sum(F.when(F.col("rows") > 1, F.col("rows")).otherwise(0)).alias("repeated")
    )
    return {(tuple(c for i, c in enumerate(r.g) if i != r["at"]), r.g[r["at"]]): (r.breaking, r.repeated) for r in sums.collect()}


def _homes(cells: DataFrame, n: int) -> list[int]:
    """Columns without a common value, those with the rarest first."""
    values = cells.select(F.posexplode("cells").alias("c", "value")).groupBy("c", "value").count()
    most = {r.c: r.most for r in values.groupBy("c").agg(F.max("count").alias("most")).collect()}
    return sorted((c for c in most if most[c] <= COMMON * n), key=lambda c: (most[c], c))


def _dealt(cells: DataFrame, homes: Sequence[int], n: int) -> DataFrame:
    """All rows once for each home column, those with equal values of it in one task."""
    copies = cells.select("cells", F.explode(F.array(*map(F.lit, homes))).alias("home"))
    tasks = max(n * len(homes) // ROWS_A_TASK, cells.sparkSession.sparkContext.defaultParallelism)
    return copies.repartition(tasks, "home", F.expr("cells[home]"))


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray]]:
    """A task's rows of each home, as one array with a line for each column."""
    parts: dict[int, list[np.ndarray]] = {}
    for frame in frames:
        for home, cells in frame.groupby("home")["cells"]:
            parts.setdefault(int(home), []).append(np.stack(cells.to_numpy()).T)
    for home in list(parts):
        yield home, np.concatenate(parts.pop(home), axis=1)


def _sizes(new: np.ndarray) -> np.ndarray:
    """Lengths of the runs that begin where ``new`` is true."""
    return np.diff(np.append(np.flatnonzero(new), len(new)))


def _repeated(block: np.ndarray, x: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows that agree on ``x`` with another one, class by class, and the classes' sizes."""
    key = np.zeros(block.shape[1], np.int64)
    for c in x:
        key = key * MIX + block[c]
    order = np.argsort(key)
    key = key[order]
    sizes = _sizes(np.append(True, key[1:] != key[:-1]))
    return order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]


def _breaking(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of the values that differ from their class's most frequent one (of equally frequent ones, the greatest)."""
    if not len(values):
        return np.zeros(0, np.int64)
    held = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((values, held))
    values = values[order]
    new = np.append(True, (values[1:] != values[:-1]) | (held[1:] != held[:-1]))
    counts, kind = _sizes(new), np.cumsum(new) - 1
    of = held[new]
    first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    most = np.maximum.reduceat(counts, first)
    usual = np.maximum.reduceat(np.where(counts == most[of], np.arange(len(counts)), -1), first)
    return order[kind != usual[held]]


def _counts_where_dealt(dealt: DataFrame, wanted: dict[int, dict[tuple[int, ...], list[int]]]) -> dict[Rule, tuple[int, int]]:
    """As :func:`_counts`, for the sets that each home is asked for; too low where a set lacks its home."""
    sets = [x for some in wanted.values() for x in some]
    numbers = {x: i for i, x in enumerate(sets)}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for home, block in _blocks(frames):
            found = []
            for x, others in wanted.get(home, {}).items():
                rows, sizes = _repeated(block, x)
                found += [(numbers[x], a, len(_breaking(block[a][rows], sizes)), len(rows)) for a in others]
            yield pd.DataFrame(found, columns=["x", "a", "breaking", "repeated"])

    found = dealt.mapInPandas(count, "x int, a int, breaking bigint, repeated bigint")
    sums = found.groupBy("x", "a").agg(F.sum("breaking").alias("breaking"), F.sum("repeated").alias("repeated"))
    return {(sets[r.x], r.a): (r.breaking, r.repeated) for r in sums.collect()}


def _by_home(rules: Sequence[Rule], homes: Sequence[int], default: Sequence[int] = ()) -> dict[int, dict[tuple[int, ...], list[int]]]:
    """Rules under the first home column that their set holds; the others under ``default``, if any."""
    found: dict[int, dict[tuple[int, ...], list[int]]] = {}
    for x, a in rules:
        for home in [h for h in homes if h in x][:1] or default:
            found.setdefault(home, {}).setdefault(tuple(x), []).append(a)
    return found


def column_rules(table: DataFrame, exceptions: float = 0.01) -> list[tuple[tuple[int, ...], int, int, int]]:
    """Minimal (set, column, n_breaking, n_repeated) such that the set determines the column.

    Columns are given by position.  Up to a share of ``exceptions`` of all rows
    may break a rule: n_breaking is the fewest rows to remove until none does.
    n_repeated counts the rows that agree on the set with another one; few of
    them mean that the rule may be chance.  An empty table has no rules.
    """
    cells = table.select(_cells(table).alias("cells"))
    n, columns, rules = table.count(), range(len(table.columns)), []
    homes = _homes(cells, n)
    dealt = _dealt(cells, homes, n).persist() if homes else None
    holds: dict[int, list[set]] = {c: [] for c in columns}
    for size in columns if n else ():
        wanted = sorted((x, a) for x in combinations(columns, size) for a in columns if a not in x and not any(h <= set(x) for h in holds[a]))
        if not wanted:
            break
        counts = _counts_where_dealt(dealt, _by_home(wanted, homes, homes[:1])) if homes else {}
        apart = [(x, a) for x, a in wanted if not set(x) & set(homes) and counts.get((x, a), (0, 0))[0] <= exceptions * n]
        if apart:
            counts |= _counts(cells, sorted({tuple(sorted((*x, a))) for x, a in apart}))
        for x, a in wanted:
            breaking, repeated = counts[x, a]
            if breaking <= exceptions * n:
                rules.append((x, a, breaking, repeated))
                holds[a].append(set(x))
    if dealt is not None:
        dealt.unpersist()
    return rules


def _marks(cells: DataFrame, rules: dict[int, Rule]) -> DataFrame:
    """(rule, cells) of the rows that break a rule, by grouping all rows for each rule."""
    listed = ", ".join(f"struct({i} as rule, cast(array({', '.join(map(str, x))}) as array<int>) as x, {a} as a)" for i, (x, a) in rules.items())
    told = F.expr(f"inline(transform(array({listed}), r -> struct(r.rule, transform(r.x, c -> cells[c]) as key, cells[r.a] as value)))")
    kinds = cells.select(told).groupBy("rule", "key", "value").agg(F.count(F.lit(1)).alias("n"))
    usual = kinds.groupBy("rule", "key").agg(F.max(F.struct("n", "value")).getField("value").alias("usual"), F.count(F.lit(1)).alias("kinds"))
    marked = cells.select("cells", told).join(usual.where("kinds > 1").drop("kinds"), ["rule", "key"])
    return marked.where("value <> usual").select("rule", "cells")


def breaking_rows(table: DataFrame, rules: Sequence[tuple[Sequence[int], int]]) -> DataFrame:
    """Rows (determinant, dependent, columns...) that break a rule.

    Among rows that agree on a rule's set, those with the most frequent value
    stay (of equally frequent ones, one) and the others are returned.
    """
    names = table.columns
    if not rules:
        return table.select(F.lit("").alias("determinant"), F.lit("").alias("dependent"), "*").where("false")
    cells, n = table.select(_cells(table).alias("cells")), table.count()
    used = _homes(cells, n)
    used = [h for h in used if h in _by_home(rules, used)]
    wanted, numbers = _by_home(rules, used), {(tuple(x), a): i for i, (x, a) in enumerate(rules)}

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for home, block in _blocks(frames):
            for x, others in wanted.get(home, {}).items():
                rows, sizes = _repeated(block, x)
                for a in others:
                    broken = block[:, rows[_breaking(block[a][rows], sizes)]]
                    if broken.size:
                        yield pd.DataFrame({"rule": numbers[x, a], "cells": list(broken.T)})

    marks = [_dealt(cells, used, n).mapInPandas(mark, "rule int, cells array<bigint>")] if used else []
    apart = {i: r for r, i in numbers.items() if not set(r[0]) & set(used)}
    if apart:
        marks.append(_marks(cells, apart))
    # Equal rows break the same rules, so cells tell which rows are meant.
    broken = table.select(F.struct(*names).alias("row"), _cells(table).alias("cells")).join(reduce(DataFrame.union, marks).distinct(), "cells")
    texts = [F.array(*[F.lit(t) for t in some])[F.col("rule")] for some in ([",".join(names[c] for c in x) for x, _ in rules], [names[a] for _, a in rules])]
    return broken.select(texts[0].alias("determinant"), texts[1].alias("dependent"), "row.*")

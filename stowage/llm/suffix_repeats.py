"""Passages that already stand earlier in the corpus, removed byte by byte.

Every window of 100 bytes is named by a 64-bit hash, made within a task from the
hashes of shorter strings in it.  Equal names mean equal windows.

Sorting a name for every byte would take many times the corpus in shuffled data.
Each run of neighbouring windows is therefore represented by its anchor, the
32-byte string in it whose name is smallest.  Equal windows have equal anchors,
so nothing is missed: a first sort drops anchors that occur once and settles runs
that repeat whole, and only the runs that are left are looked at window by window.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.llm.staging import broadcast_if_small, read_table, staged
from stowage.operators.ordering import number_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 100
ANCHOR = 32
# Window starts handled at once, which bounds memory for very long texts; also
# the room for positions in the low bits of an anchor's rank.
BLOCK = 1 << 20
POSITION_BITS = 21
# Rows that a task compares with each other before it sends them on.
BATCH = 200_000
# Different runs of an anchor that a task sends to the anchor's group; of more, one goes there.
CROWD = 8
SENT = "name long, anchor long, doc long, at long, later boolean"


def _mix(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def _double(names: np.ndarray, offset: int) -> np.ndarray:
    """Names of longer strings from the names at each position and ``offset`` further on."""
    longer = names[:-offset] * np.uint64(0x9E3779B97F4A7C15)
    longer += names[offset:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return _mix(longer)


def window_names(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit names of the anchor-sized strings and of the windows at every position."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) * np.uint64(0xFF51AFD7ED558CCD)
    names = _double(_mix(eight), 8)
    anchors = _double(names, 16)
    return anchors, _double(_double(anchors, 32), WINDOW - 64)


def runs(data: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of window starts with a common anchor, block by block.

    Yields the block's first byte, the names of its windows, each run's first and
    last start in the block, and its anchor's name.
    """
    for begin in range(0, max(len(data) - WINDOW + 1, 0), BLOCK):
        anchors, windows = window_names(data[begin : begin + BLOCK + WINDOW - 1])
        low = np.uint64((1 << POSITION_BITS) - 1)
        least, width = (anchors & ~low) | np.arange(len(anchors), dtype=np.uint64), 1
        span = WINDOW - ANCHOR + 1
        while width < span:  # the smallest rank of each window; of equal ones, the leftmost
            step = min(width, span - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        at = (least & low).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(at)) + 1))
        yield begin, windows, first, np.append(first[1:], len(at)) - 1, anchors[at[first]]


def _sent(pieces: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pd.DataFrame]:
    """Frames (name, anchor, doc, at, later) from each text's names, their anchors, number and places.

    ``later`` marks names that stand earlier in the same frame.  They are settled
    and need no comparison, so other anchors spread them: of a passage that fills
    the corpus, a group gets one row a frame instead of one a text.
    """

    def frame(held: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        held.sort(key=lambda piece: (piece[2][0], piece[3][0]))
        name, anchor, doc, at = map(np.concatenate, zip(*held))
        _, first, group = np.unique(name, return_index=True, return_inverse=True)
        first = first[group]
        later = (anchor[first] == anchor) & ((doc[first] != doc) | (at[first] != at))
        anchor[later] = _mix(name[later].view(np.uint64) + _mix((doc[later] << 20 ^ at[later]).astype(np.uint64))).view(np.int64)
        return pd.DataFrame({"name": name, "anchor": anchor, "doc": doc, "at": at, "later": later})

    held, size = [], 0
    for piece in pieces:
        if len(piece[0]):
            held.append(piece)
            size += len(piece[0])
        if size >= BATCH:
            yield frame(held)
            held, size = [], 0
    if held:
        yield frame(held)


def spread_crowds(frame: pd.DataFrame) -> pd.DataFrame:
    """``frame`` with ``crowded``, which marks runs whose anchor has more than CROWD different ones in the frame.

    Such an anchor is proven to be shared.  One run tells the anchor's group so;
    the others get anchors of their own, where only equal runs meet.
    """
    rows = np.flatnonzero(~frame["later"].to_numpy())
    name, anchor = frame["name"].to_numpy(), frame["anchor"].to_numpy().copy()
    _, first, group, kinds = np.unique(anchor[rows], return_index=True, return_inverse=True, return_counts=True)
    crowded, apart = np.zeros(len(frame), bool), kinds[group] > CROWD
    crowded[rows[apart]] = True
    apart[first] = False
    apart = rows[apart]
    anchor[apart] = _mix(name[apart].view(np.uint64) + anchor[apart].view(np.uint64)).view(np.int64)
    return frame.assign(anchor=anchor, crowded=crowded)


def whole_runs(text: bytes) -> Iterator[tuple]:
    """Blocks as in runs(), with a name for all bytes of each run and whether it is new in its block."""
    for begin, windows, first, last, anchor in runs(text):
        whole = _mix(windows[first] * np.uint64(0x9E3779B97F4A7C15) + windows[last] + (last - first).astype(np.uint64))
        new = np.zeros(len(whole), dtype=bool)
        new[np.unique(whole, return_index=True)[1]] = True
        yield begin, windows, first, last, anchor, whole, new


def emit_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows as in _sent() and spread_crowds() for the runs of each text; places are the runs' numbers.

    A run that its own text repeats is sent once, so that a text made of one
    phrase doesn't fill a group by itself.
    """

    def pieces():
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"]):
                count = 0
                for *_, anchor, whole, new in whole_runs(text.encode()):
                    order = count + np.flatnonzero(new)
                    count += len(new)
                    yield whole[new].view(np.int64), anchor[new].view(np.int64), np.full(len(order), doc, np.int64), order

    return map(spread_crowds, _sent(pieces()))


def _spread(ranges) -> np.ndarray:
    """All numbers of inclusive ranges (first, last), in order."""
    return np.sort(np.concatenate([np.zeros(0, np.int64), *(np.arange(r["first"], r["last"] + 1) for r in ranges)]).astype(np.int64))


def emit_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows as in _sent() for every window of the runs listed in ``ranges``; places are the windows' starts."""

    def pieces():
        for batch in batches:
            for doc, text, ranges in zip(batch["doc"], batch["text"], batch["ranges"]):
                wanted, count = _spread(ranges), 0
                for begin, windows, first, last, anchor in runs(text.encode()):
                    here = wanted[(wanted >= count) & (wanted < count + len(first))] - count
                    count += len(first)
                    sizes = last[here] - first[here] + 1
                    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    starts = np.repeat(first[here], sizes) + within
                    yield windows[starts].view(np.int64), np.repeat(anchor[here], sizes).view(np.int64), np.full(len(starts), doc, np.int64), begin + starts

    return _sent(pieces())


def remove_repeats(text: str | None, whole, starts) -> tuple[int, int, bytes]:
    """Bytes removed, removed spans and what is left, given ranges of repeated runs and of window starts."""
    data = (text or "").encode()
    edges, count, wanted = np.zeros(len(data) + 1, np.int64), 0, _spread(whole)
    for begin, _, first, last, _, _, new in whole_runs(data):
        again = ~new
        again[wanted[(wanted >= count) & (wanted < count + len(new))] - count] = True
        count += len(new)
        np.add.at(edges, begin + first[again], 1)
        np.add.at(edges, begin + last[again] + WINDOW, -1)
    for r in starts:
        edges[r["first"]] += 1
        edges[r["last"] + WINDOW] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()


def ranges(rows: DataFrame, value: str, name: str) -> DataFrame:
    """One row per doc with the inclusive ranges (first, last) that its values form."""
    island = F.col(value) - F.row_number().over(Window.partitionBy("doc").orderBy(value))
    each = rows.withColumn("island", island).groupBy("doc", "island").agg(F.min(value).cast("long").alias("first"), F.max(value).cast("long").alias("last"))
    return staged(each.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias(name)), name)


def find_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with what is known of each text's repeats.

    ``copy`` tells that the whole text stands in an earlier document; otherwise
    ``whole`` and ``starts`` have the ranges of repeated runs and of repeated
    windows.  The order is by doc_id, NULL first; documents with equal ids are
    ordered by a hash of their texts, and rows equal in both are one document.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    first = F.min(F.struct(F.isnotnull("doc_id").alias("known"), "doc_id"))
    distinct = staged(keyed.groupBy("text_hash").agg(first.alias("first")), "distinct-texts").select("text_hash", "first.*")
    order = number_rows(distinct, ["known", "doc_id", "text_hash"], "doc").select("text_hash", F.col("doc_id").alias("first_id"), "doc")
    order = staged(order, "text-order")
    numbered = keyed.join(broadcast_if_small(order), "text_hash").withColumn("copy", ~F.col("doc_id").eqNullSafe(F.col("first_id")))
    texts = numbered.where(~F.col("copy") & (F.octet_length("text") >= WINDOW)).select("doc", "text")

    found = texts.mapInPandas(emit_runs, f"{SENT}, crowded boolean")
    alike = Window.partitionBy("anchor").orderBy("name", "doc", "at")
    last = F.lag(F.struct("name", "doc", "at")).over(alike)  # rows equal in id and text send the same run twice
    again = (last["name"] == F.col("name")) & ((last["doc"] != F.col("doc")) | (last["at"] != F.col("at")))
    sorted_runs = found.withColumn("repeated", F.col("later") | F.coalesce(again, F.lit(False))).withColumn(
        "shared", F.col("later") | F.col("crowded") | F.lag("doc").over(alike).isNotNull() | F.lead("doc").over(alike).isNotNull()
    )
    shared = staged(sorted_runs.where("shared").select("anchor", "doc", F.col("at").alias("run"), "repeated", "crowded"), "shared-runs")
    groups = shared.where("crowded or not repeated").groupBy("anchor").agg(F.count_if(~F.col("repeated")).alias("kinds"), F.bool_or("crowded").alias("crowded"))
    kinds = groups.where("kinds > 1 or crowded")
    open_runs = ranges(shared.where("not repeated").join(kinds, "anchor", "left_semi").select("doc", "run"), "run", "ranges")

    windows = texts.join(broadcast_if_small(open_runs), "doc").mapInPandas(emit_windows, SENT)
    same = Window.partitionBy("name", "anchor", "later").orderBy("doc", "at")
    before = windows.withColumn("before", F.lag(F.struct("doc", "at")).over(same))
    later = before.where("later or before <> struct(doc, at)").select("doc", F.col("at").alias("start")).distinct()
    whole = ranges(shared.where("repeated").select("doc", "run").distinct(), "run", "whole")
    repeats = staged(whole.join(ranges(later, "start", "starts"), "doc", "full"), "repeats")
    return numbered.join(broadcast_if_small(repeats), "doc", "left").select("doc_id", "text", "copy", "whole", "starts")


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that start earlier in the corpus."""

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def removed(text: pd.Series, copy: pd.Series, whole: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for t, c, w, s in zip(text, copy, whole, starts):
            size = len(t.encode()) if c else 0
            n, spans, kept = (size, 1, b"") if size >= WINDOW else remove_repeats(t, () if w is None else w, () if s is None else s)
            out.append((n, spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept_sha256"])

    found = find_repeats(read_table(spark, tables_dir, "documents"))
    cleaned = found.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed("text", "copy", "whole", "starts").alias("r"))
    return cleaned.select("doc_id", "n_bytes", "r.*")

"""The trie of all conversations: which openings they share, and what sharing them saves.

A node stands for a distinct sequence of first turns.  Turns get ids that also
stand for all turns before them, so a conversation is a string of ids and equal
ids mean equal openings.  As in a burst trie, conversations lie in containers
under trie heads: a container that would hold too many bursts into one for each
next turn id.  The others are dealt to tasks, sorted, and swept once from first
to last, which closes each node after its last conversation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.staging import broadcast_if_small, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Conversations that a container holds before it bursts.
CONTAINER = 20_000
# Bytes of a turn's id.
ID = 16
NOBODY = sha256().hexdigest()

NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# Nodes at the top of a container also say under which head it lies.
SWEPT = f"{NODES}, head binary, head_chars array<int>"
_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
SWEPT_SCHEMA = pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in SWEPT.split(", "))])


def turn_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Rows (conv_id, path, chars): the chained ids of each conversation's turns, and their lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text)))
    turn = F.struct(F.isnotnull("turn").alias("numbered"), "turn", said.alias("said"), F.length(text).alias("chars"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for said in batch["said"]:
                path, last = [], b""
                for turn in said.as_py():
                    last = blake2b(last + turn, digest_size=ID).digest()
                    path.append(last)
                paths.append(b"".join(path))
            yield pa.record_batch([batch["conv_id"], pa.array(paths, pa.binary()), batch["chars"]], ["conv_id", "path", "chars"])

    chained = ordered.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("t.said").alias("said"), F.col("t.chars").alias("chars"))
    return chained.mapInArrow(chain, "conv_id long, path binary, chars array<int>")


def burst_heads(paths: DataFrame, container: int) -> DataFrame | None:
    """Nodes (node, depth) with more than ``container`` conversations.

    Each round looks only at conversations below the deepest heads found so
    far, and twice as many turns further.
    """
    found, depth, crowded = [], 0, paths
    while True:
        levels = F.sequence(F.lit(depth + 1), F.least(F.lit(2 * depth + 2), F.expr(f"int(length(path) / {ID})")))
        below = crowded.where(F.length("path") > ID * depth).select("path", F.explode(levels).alias("depth"))
        sizes = below.groupBy("depth", F.expr(f"substring(path, {ID} * (depth - 1) + 1, {ID})").alias("node")).count()
        heads = staged(sizes.where(F.col("count") > container).select("node", "depth"), "trie-heads")
        if heads.isEmpty():
            return reduce(DataFrame.unionAll, found) if found else None
        found.append(heads)
        depth = 2 * depth + 2
        deepest = broadcast_if_small(heads.where(F.col("depth") == depth).select("node"))
        crowded = paths.join(deepest, F.substring("path", ID * (depth - 1) + 1, ID) == F.col("node"), "left_semi")


def in_containers(paths: DataFrame, container: int) -> DataFrame:
    """``paths`` with the number of turns above their container (``above``) and its first node (``top``)."""
    heads = burst_heads(paths, container)
    if heads is None:
        placed = paths.withColumn("above", F.lit(0))
    else:
        deepest = heads.agg(F.max("depth")).first()[0]
        levels = F.sequence(F.lit(1), F.least(F.lit(deepest), F.expr(f"int(length(path) / {ID})")))
        nodes = paths.where("length(path) > 0").select("conv_id", "path", F.explode(levels).alias("d"))
        nodes = nodes.select("conv_id", "d", F.expr(f"substring(path, {ID} * (d - 1) + 1, {ID})").alias("node"))
        above = nodes.join(broadcast_if_small(heads.select("node")), "node").groupBy("conv_id").agg(F.max("d").alias("above"))
        placed = paths.join(above, "conv_id", "left").fillna(0, ["above"])
    return placed.withColumn("top", F.expr(f"substring(path, 1, {ID} * (above + 1))"))


class Node:
    """A node whose conversations are being swept."""

    __slots__ = ("id", "depth", "chars", "least", "n", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, id: bytes, depth: int, chars: int):
        self.id, self.depth, self.chars = id, depth, chars
        self.least, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.waiting = None, []

    def add(self, conv_id: int, n: int) -> None:
        self.least = conv_id if self.least is None else min(self.least, conv_id)
        self.n += n

    def end(self, conv_id: int) -> None:
        """A conversation ends here; they come in ascending order."""
        if self.ends is None:
            self.ends = sha256(b"%d" % conv_id)
        else:
            self.ends.update(b",%d" % conv_id)
        self.add(conv_id, 1)


class Sweep:
    """Makes nodes of sorted conversations; holds the open nodes and their closed children only."""

    def __init__(self):
        self.open: list[Node] = []
        self.top = self.head = None
        self.done: list[tuple] = []

    def close(self) -> None:
        node = self.open.pop()
        node.saved += (node.n - 1) * node.chars
        node.leaves = node.leaves or 1
        self.done += [(*row[:2], node.least, *row[3:]) for row in node.waiting]
        row = (node.least, node.depth, None, node.n, node.children, node.leaves, node.saved, node.ends.hexdigest() if node.ends else NOBODY)
        if not self.open:
            self.done.append((*row, *self.head))
            return
        parent = self.open[-1]
        parent.add(node.least, node.n)
        parent.children += 1
        parent.leaves += node.leaves
        parent.saved += node.saved
        parent.waiting.append((*row, None, None))

    def add(self, conv_id: int, path: bytes, chars: list[int], above: int, top: bytes) -> None:
        if top != self.top:
            self.finish()
            self.top, self.head = top, (path[: ID * above], chars[:above])
        while self.open and self.open[-1].id != path[ID * (self.open[-1].depth - 1) : ID * self.open[-1].depth]:
            self.close()
        if not self.open:  # conversations that end at the head itself get a node beside its containers
            depth = len(top) // ID
            self.open.append(Node(top[-ID:], depth, chars[depth - 1] if depth else 0))
        for depth in range(self.open[-1].depth + 1, len(path) // ID + 1):
            self.open.append(Node(path[ID * (depth - 1) : ID * depth], depth, chars[depth - 1]))
        self.open[-1].end(conv_id)

    def finish(self) -> None:
        while self.open:
            self.close()


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state = Sweep()

    def taken() -> pa.RecordBatch:
        rows, state.done = state.done, []
        columns = zip(*rows) if rows else [()] * len(SWEPT_SCHEMA)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, SWEPT_SCHEMA)], schema=SWEPT_SCHEMA)

    for batch in batches:
        for row in zip(*(batch[c] for c in ("conv_id", "path", "chars", "above", "top"))):
            state.add(*(v.as_py() for v in row))
            if len(state.done) > 10_000:
                yield taken()
    state.finish()
    yield taken()


def _ancestors(heads: DataFrame) -> DataFrame:
    """A row for each head and node on the way to it, itself included (``node``, ``depth``)."""
    out = heads.withColumn("depth", F.explode(F.sequence(F.lit(0), F.expr(f"int(length(head) / {ID})"))))
    return out.withColumn("node", F.expr(f"substring(head, 1, {ID} * depth)")).withColumn("own", F.expr("node = head"))


def head_nodes(swept: DataFrame) -> DataFrame:
    """Nodes of the trie heads, with their ``head`` path, from the containers below them."""
    inside = F.expr(f"depth > length(head) / {ID}")
    direct = swept.where("head is not null").groupBy("head").agg(
        F.max("head_chars").alias("chars"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.count_if(inside).alias("n_children"), F.sum(F.when(inside, F.col("n_leaves")).otherwise(0)).alias("n_leaves"),
        F.sum(F.when(inside, F.col("saved_tokens")).otherwise(0)).alias("saved_tokens"), F.max(F.when(~inside, F.col("ends_sha256"))).alias("ends"),
    )
    whole = staged(_ancestors(direct).groupBy("node", "depth").agg(
        F.max(F.when(F.col("depth") > 0, F.get("chars", F.col("depth") - 1)).otherwise(0)).alias("chars"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.sum(F.when(F.col("own"), F.col("n_children")).otherwise(0)).alias("n_children"),
        F.coalesce(F.max(F.when(F.col("own"), F.col("ends"))), F.lit(NOBODY)).alias("ends_sha256"),
    ), "head-nodes")
    parent = F.expr(f"substring(node, 1, {ID} * (depth - 1))")
    heads_below = whole.where("depth > 0").groupBy(parent.alias("node")).agg(F.count(F.lit(1)).alias("heads_below"))
    whole = whole.join(heads_below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("heads_below", F.lit(0)))
    own = whole.select(F.col("node").alias("head"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    own = _ancestors(own).groupBy("node").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    above = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = whole.join(own, "node").join(above, (F.col("depth") > 0) & (parent == F.col("parent")), "left")
    return whole.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"), "ends_sha256", F.col("node").alias("head"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row for each node: a distinct sequence of first turns (role and text), from the empty one.

    ``conv_id`` is the smallest conversation that starts this way and
    ``parent_conv_id`` that of the node one turn shorter; ``n_leaves`` counts the
    childless nodes in a node's subtree and ``saved_tokens`` the characters that
    its conversations need not repeat.  ``ends_sha256`` hashes the ids of those
    that end here.

    Turns are taken in order of ``turn``, NULL first; equal numbers are ordered by
    what is said, and repeated rows are turns of their own.  NULL roles and texts
    are empty.  Turns without conv_id are left out.  Conversations without turns
    count if ``conversations`` lists them; without any conversation there is no
    node.  A task holds one conversation's turns as 20 bytes each, never their texts.
    """
    paths = staged(turn_paths(turns, conversations), "turn-paths")
    dealt = in_containers(paths, container).repartition("top").sortWithinPartitions("path", "conv_id")
    swept = staged(dealt.select("conv_id", "path", "chars", "above", "top").mapInArrow(sweep, SWEPT), "swept-nodes")
    heads = broadcast_if_small(staged(head_nodes(swept), "trie-heads"))
    tops = swept.where(f"depth > length(head) / {ID}").drop("parent_conv_id")
    tops = tops.join(heads.select("head", F.col("conv_id").alias("parent_conv_id")), "head")
    columns = [c.split()[0] for c in NODES.split(", ")]
    return swept.where("head is null").select(columns).unionAll(tops.select(columns)).unionAll(heads.select(columns))

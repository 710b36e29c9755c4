"""Collocations, conversation tries and line quality, on small texts and chats made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowage.llm import conversation_trie, line_quality, phrases


def collocations_one_by_one(rows, least, top):
    """The same results, by counting every phrase of every text in one place."""
    counts, out = {}, []
    for lang, text in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            found[()] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        frequent = {p for p, a in found.items() if a >= least and len(p) > 1}
        covered = {p[i : i + n] for p in frequent for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * found[p] >= 80 * found[p[i : i + n]]}
        scored = []
        for p in frequent - covered:
            a, cuts = found[p], range(1, len(p))
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in cuts)
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, found[()], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    words = "Red green blue red, Straße été. 日本 x\tx one\x0btwo ! a;b   end\r\nnext".split(" ")
    rows = [(r.choice(["en", "de", None, "und"]), " ".join(r.choice(words) for _ in range(r.randrange(60)))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), (None, " \n "), ("en", "red green blue " * 3000), ("en", "ha " * 5000)] + rows[:20]


@pytest.mark.parametrize("held", [phrases.HELD_PHRASES, 20])
def test_collocations_equal_counting_in_one_place(spark, texts, monkeypatch, held):
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)  # few held phrases: subtrees leave early
    monkeypatch.setattr(phrases, "CONTAINER", held // 5)
    monkeypatch.setattr(phrases, "SLICE", 500)
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], "lang string, text string, a long, phrase string").repartition(4)
    got = phrases.collocations(docs, 10, 40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == collocations_one_by_one(texts, 10, 40)
    assert phrases.collocations(docs.where("false"), 10).count() == 0


def trie_one_by_one(chats):
    """The same nodes, from every opening of every conversation."""
    members, children, out = {}, {}, []
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node, inside in members.items():
        below = [m for m in members if m[: len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in inside if len(chats[c]) == len(node))))
        out.append((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children.get(node, [])),
            sum(m not in children for m in below), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


@pytest.mark.parametrize("container", [conversation_trie.CONTAINER, 6, 0])
def test_trie_equals_all_openings(spark, container):
    # Chats are made up: short turns of few kinds, so that many openings are shared.
    r = random.Random(5)
    rows = [(c, t, r.choice(["user", None]), r.choice(["hi", "é", None, "", "more"])) for c in range(120) for t in range(r.randrange(1, 7))]
    rows += [(c, t, "user", "same") for c in range(200, 240) for t in range(9)]  # a long opening that many share
    rows += [(c, None, "system", "first") for c in range(100, 130)] + rows[:9]
    chats = {c: [] for c in range(245)}
    for c, t, role, text in sorted(rows, key=lambda x: (x[0], x[1] is not None, x[1] or 0)):
        chats[c].append((t, role or "", text or ""))
    repeated = {c for c, *_ in rows[:9]}  # equal turn numbers: their order is by what is said, so tell them apart no further
    rows, chats = [x for x in rows if x[0] not in repeated], {c: [x[1:] for x in t] for c, t in chats.items() if c not in repeated}
    turns = spark.createDataFrame([(*x, 7) for x in rows], "conv_id long, turn int, role string, text string, depth int")
    got = conversation_trie.conversation_trie(turns.repartition(5), spark.createDataFrame([(c,) for c in chats], "conv_id long"), container)
    assert sorted(map(tuple, got.collect()), key=repr) == trie_one_by_one(chats)


def test_trie_of_odd_turns(spark):
    # Made-up turns: repeated rows, equal numbers in another order, no conversation.
    rows = [(1, 1, "user", "a"), (1, 1, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "a"), (3, 1, "user", "a"), (3, 1, "user", "b"), (None, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    nodes = conversation_trie.conversation_trie(turns).collect()
    assert max(n.n_convs for n in nodes if n.depth == 2) == 2 and [n.n_convs for n in nodes if n.depth == 0] == [3]
    assert conversation_trie.conversation_trie(turns.where("false")).count() == 0


def lines_of(r, good):
    words = "alpha beta gamma delta of the and in".split()
    line = [r.choice(words) for _ in range(r.randrange(4, 20))]
    return " ".join(line) + "." if good else " ".join(w.upper() + "!!" for w in line) if r.random() < 0.5 else " ".join([line[0]] * 30)


def test_line_quality_on_held_out_texts(spark):
    r = random.Random(6)
    rows = [(i, "\n".join(lines_of(r, i % 3 > 0 or r.random() < 0.2) for _ in range(r.randrange(1, 9))), int(i % 3 > 0)) for i in range(900)]
    odd = [(900, None, None), (901, "", None), (902, " \n\n", None), (903, "x\n" * 20000, None), (904, "one " * 50000, 1), (None, "text", None), (None, "text", None)]
    docs = spark.createDataFrame([(*x, "s") for x in rows + odd], "doc_id long, text string, quality int, score string")
    labels = docs.select("doc_id", "quality").where("doc_id is not null")
    scored = line_quality.score_quality(docs, line_quality.train(docs, labels.where(~line_quality.held_out())))
    assert scored.columns == docs.columns
    found = scored.withColumn("held_out", line_quality.held_out()).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= x.score <= 1 for x in found)
    judged = [x for x in found if x.held_out and x.quality is not None]
    assert np.mean([(x.score >= 0.5) == x.quality for x in judged]) > 0.9
    unlearned = line_quality.score_quality(docs, line_quality.train(docs, labels.where("false")))
    assert unlearned.select("score").distinct().count() == 1
    assert scored.where(F.lit(False)).count() == 0


def test_marginals_equal_all_labellings():
    r = np.random.default_rng(7)
    sizes = [1, 4, 2, 4]
    chains = line_quality.Chains([np.ones((n, line_quality.SHAPES + 1), np.float32) for n in sizes])
    model = line_quality.LineField(np.zeros((line_quality.SHAPES, line_quality.LEVELS - 1)), follows=r.normal(size=(2, 2)))
    evidence = r.normal(size=sum(sizes))
    good, _ = model.marginals(chains, evidence)
    for start, n in zip(chains.starts, sizes):
        total, ones = 0.0, np.zeros(n)
        for k in range(2**n):
            labels = np.array([k >> i & 1 for i in range(n)])
            weight = np.exp(evidence[start : start + n] @ labels + sum(model.follows[a, b] for a, b in zip(labels, labels[1:])))
            total, ones = total + weight, ones + weight * labels
        assert good[start : start + n] == pytest.approx(ones / total)

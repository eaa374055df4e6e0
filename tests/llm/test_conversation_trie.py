"""The conversation trie against one built from all prefixes in memory. All chat turns are made up for the tests."""

import hashlib
import random

import pytest

from crewbrief.llm import conversation_trie as module
from crewbrief.llm.conversation_trie import member_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(talks):
    """{conversation: turns} to {(conv_id, depth): (parent, n_convs, n_children, n_leaves, saved_bytes, members that end)}."""
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        parent = min(members[prefix[:-1]]) if prefix else None
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(prefix))
        found[min(convs), len(prefix)] = parent, len(convs), len(children), len(leaves), saved, ends
    return found


def check(spark, talks, shuffled=True):
    rows = [(c, n, role, text) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    if shuffled:
        random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as depth", "2 as conv", "3 as single")
    trie = prefix_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    ends = {(r.conv_id, r.depth): r.digest for r in member_digests(trie.ends).collect()}
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in trie.nodes.collect()}
    want = brute_force(talks)
    assert got == {k: v[:5] for k, v in want.items()}
    assert ends == {k: hashlib.sha256(v[5].encode()).hexdigest() for k, v in want.items() if v[5]}


def made_up_talks():
    dice = random.Random(3)
    talks = {c: [(dice.choice(["user", "assistant"]), dice.choice(["hi", "", "é" * 5, "yes"])) for _ in range(dice.randrange(0, 7))]
             for c in range(120)}
    talks[200] = talks[201] = [("user", "once"), ("assistant", "more")] * 12
    talks[202] = talks[200] + [("user", "end")]
    return talks


def test_like_all_prefixes_in_memory(spark):
    check(spark, made_up_talks())


def test_chunks_runs_and_a_crowded_sketch(spark, monkeypatch):
    monkeypatch.setattr(module, "TURNS_PER_CHUNK", 3)
    monkeypatch.setattr(module, "IDS_PER_RUN", 7)
    monkeypatch.setattr(module, "HOT", 4)
    monkeypatch.setattr(module, "SKETCH_WIDTH", 64)
    monkeypatch.setattr(module, "SKETCH_PART", 16)
    check(spark, made_up_talks())


def test_odd_rows(spark):
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, 5, "user", "a"), (2, 9, "", ""), (2, 9, "", ""), (None, 0, "user", "a")]
    nodes = prefix_trie(spark.createDataFrame(rows, SCHEMA)).nodes
    assert {(r.conv_id, r.depth): r.n_convs for r in nodes.collect()} == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 3): 1}
    trie = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == 0 and member_digests(trie.ends).count() == 0


@pytest.mark.parametrize("text", ["long " * 400_000])
def test_a_long_text(spark, text):
    check(spark, {1: [("user", text), ("assistant", "b")], 2: [("user", text)]})

"""The trie of made-up conversations against building it node by node."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm import prefix_trie as tries
from tidemark.llm.prefix_trie import NodeTable, prefix_trie


def expected(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, sums = [], {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [sums[child] for child in children[node]]
        sums[node] = (sum(n for n, _ in below) or 1, saved + sum(s for _, s in below))
        listed = ",".join(map(str, sorted(ends[node])))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), *sums[node], hashlib.sha256(listed.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard_rows", [200_000, 40])
def test_equals_building_it_node_by_node(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(tries, "SHARD_ROWS", shard_rows)
    rng = random.Random(6)
    words = ["", "hi", "Hi", "é", "a b", "x" * 3000]
    conversations = {5: [], 8: [], 9: [("", "")], 10: [("", ""), ("", "")], 11: [("ab", "c")], 12: [("a", "bc")]}
    conversations[3] = [("user", f"t{i}") for i in range(300)]
    conversations[4] = conversations[3][:200] + [("user", "end")]
    for conv_id in range(20, 400):
        if conv_id % 3 == 0:
            conversations[conv_id] = [("system", "same"), ("user", "same")]
        else:
            start = [("system", "same")] if conv_id % 2 else []
            conversations[conv_id] = start + [(rng.choice("ua"), rng.choice(words)) for _ in range(rng.randrange(7))]
    rows = [(c, i or None, r or None, t or None, 1, 2) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "no conversation", 1, 2))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, a int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 5]], "conv_id long")
    found = sorted(map(tuple, prefix_trie(turns, ids).collect()), key=repr)
    assert found == expected(conversations)


def test_repeated_turns_and_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 2, "user", "again")] * 2 + [(2, 1, "user", "again")], schema)
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=repr) == expected({1: [("user", "again")] * 2, 2: [("user", "again")]})
    assert prefix_trie(turns.limit(0)).collect() == []


def test_node_table_is_minimal_and_verified():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**62), 2**62, 5000), rng.integers(0, 3, 5000)
    a[:2000] = a[0]
    b[:2000] = np.arange(2000)
    nodes = NodeTable(np.r_[a, a], np.r_[b, b])
    assert sorted(nodes.slots(a, b)) == list(range(5000))
    with pytest.raises(ValueError):
        nodes.slots(a[:1] + 1, b[:1])

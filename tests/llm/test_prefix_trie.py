import hashlib
import random

import numpy as np
import pytest

from reviewlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node int, weight int, owner int"


def plain_trie(conversations):
    """{(conv_id, depth): (parent, members, children, leaves, saved words, digest)} from {conv_id: [(role, text)]}"""
    members = {}
    for i, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    children = {p: [c for c in members if len(c) == len(p) + 1 and c[:-1] == p] for p in members}
    out = {}

    def visit(p):
        below = [visit(c) for c in children[p]]
        leaves = sum(x for x, _ in below) or 1
        words = len(p[-1][1].encode().split()) if p else 0
        saved = (len(members[p]) - 1) * words + sum(x for _, x in below)
        ends = ",".join(str(i) for i in members[p] if len(conversations[i]) == len(p))
        out[members[p][0], len(p)] = (members[p[:-1]][0] if p else None, len(members[p]), len(below), leaves, saved,
                                      hashlib.sha256(ends.encode()).hexdigest())
        return leaves, saved
    visit(())
    return out


@pytest.fixture(scope="module")
def conversations():
    """Invented conversations: random ones, copies of one, one long one, and some without turns."""
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["yes", "no thanks", "a b  c", "", "é x"]))
    found = {i: [turn() for _ in range(rng.randrange(7))] for i in range(150)}
    found |= {i: [("user", "the same"), ("assistant", "every time")] * 3 for i in range(200, 260)}
    found[300] = found[200] + [turn() for _ in range(120)]
    return found


def found(df):
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in df.collect()}


@pytest.mark.parametrize("magnitude", [1024, 4])
def test_trie_matches_plain_recursion(spark, conversations, monkeypatch, magnitude):
    monkeypatch.setattr(prefix_trie, "MAGNITUDE", magnitude)
    monkeypatch.setattr(prefix_trie, "TASK_NODES", 100)
    rows = [(i, k - 1 if k else None, role, text or None, 1, 2, 3)
            for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert found(trie) == plain_trie(conversations)


def test_subtree_sums_of_random_forests():
    rng = np.random.default_rng(1)
    for n in (1, 2, 50, 400):
        parent = np.array([0] + [int(rng.integers(max(0, i - 4), i + 1)) for i in range(1, n)])
        values = rng.integers(0, 9, (n, 2))
        want, weight = values.copy(), np.ones(n, np.int64)
        for i in range(n - 1, -1, -1):
            if parent[i] != i:
                want[parent[i]] += want[i]
                weight[parent[i]] += weight[i]
        assert (prefix_trie.subtree_sums(parent, weight, values) == want).all()


def test_repeated_turns_and_no_rows(spark):
    table = spark.createDataFrame([(1, 0, "user", "hi")] * 2 + [(None, 0, "user", "hi")], "conv_id long, turn long, role string, text string")
    assert found(prefix_trie.prefix_trie(table)) == plain_trie({1: [("user", "hi")] * 2})
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0

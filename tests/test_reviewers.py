"""Core groups, preference rankings and close names on small made-up reviews."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators.cores import reviewer_core_groups
from reviewlens.operators.names import same_person_accounts
from reviewlens.operators.preferences import preference_ranking, ranked
from reviewlens.session import bucketed


def plain_core_groups(edges):
    """{user: (level, smallest user of the group, users, products)} by removing nodes one after the other"""
    edges = {(("u", u), ("p", p)) for u, p in edges}
    out, k = {}, 1
    while edges:
        degree = {}
        for e in edges:
            for node in e:
                degree[node] = degree.get(node, 0) + 1
        weak = {node for node, n in degree.items() if n < k}
        if weak:
            edges = {e for e in edges if not weak & set(e)}
            continue
        root = {node: node for e in edges for node in e}
        for _ in root:
            for a, b in edges:
                root[a] = root[b] = min(root[a], root[b])
        for kind, u in list(root):
            if kind == "u":
                group = [n for n in root if root[n] == root[kind, u]]
                users = [n[1] for n in group if n[0] == "u"]
                out[u] = k, min(users), len(users), len(group) - len(users)
        k += 1
    return out


def test_core_groups_match_peeling(spark):
    rng = random.Random(3)
    edges = {(f"u{rng.randrange(40)}", f"p{rng.randrange(25)}") for _ in range(110)}
    edges |= {(f"ring{i}", f"fake{j}") for i in range(5) for j in range(4)} | {("lone", "thing")}
    # A long chain, whose ends give way one after the other.
    edges |= {(f"c{i}", f"d{i + j}") for i in range(6) for j in (0, 1)}
    table = spark.createDataFrame(sorted(edges) * 2, "user_id string, product_id string")
    found = {r.user_id: tuple(r)[1:] for r in reviewer_core_groups(table).collect()}
    assert found == plain_core_groups(edges)
    assert found["ring0"] == (4, "ring0", 5, 4)


def test_strengths_satisfy_their_equations(spark):
    rng = random.Random(4)
    rows = [(f"u{u}", f"p{p}", min(5, max(0, round(p / 4 + rng.gauss(u % 3, 1))))) for u in range(40) for p in range(14) if rng.random() < 0.3]
    rows += [("x", "alone", 3), ("y", "q1", 5), ("y", "q2", 1), ("y", "q2", 2), ("z", "q2", 4), ("z", "q3", 4)]
    table = spark.createDataFrame(rows * 2, "user_id string, product_id string, score int")
    found = {r.product_id: r for r in preference_ranking(table).collect()}
    scores = {}
    for u, p, s in rows:
        scores.setdefault(u, {}).setdefault(p, []).append(s)
    n, wins, losses = {}, {}, {}
    for own in scores.values():
        own = {p: np.mean(s) for p, s in own.items()}
        for p in own:
            for q in own:
                if own[p] > own[q]:
                    wins[p], losses[q] = wins.get(p, 0) + 1, losses.get(q, 0) + 1
                    n[p, q], n[q, p] = n.get((p, q), 0) + 1, n.get((q, p), 0) + 1
    assert {p: (r.wins, r.losses) for p, r in found.items()} == {p: (wins.get(p, 0), losses.get(p, 0)) for p in {*wins, *losses}}
    for p, r in found.items():
        expected = sum(k * r.strength / (r.strength + found[q].strength) for (a, q), k in n.items() if a == p)
        assert expected + 2 * r.strength / (r.strength + 1) == pytest.approx(r.wins + 1, rel=1e-5)
    order = sorted(found.values(), key=lambda r: r.rank)
    assert [r.rank for r in order] == list(range(1, len(order) + 1))
    assert all(a.strength >= b.strength for a, b in zip(order, order[1:]))
    assert preference_ranking(table.limit(0)).count() == 0


def test_buckets_are_joined_where_they_are(spark):
    table = bucketed(spark.range(100).select((F.col("id") % 7).alias("key"), "id"), "test-buckets", ["key"])
    joined = table.join(spark.range(7).select(F.col("id").alias("key"), F.rand().alias("value")).hint("merge"), "key")
    assert joined.count() == 100
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_ranks_across_slices(spark):
    values = [random.Random(5).lognormvariate(0, 3) for _ in range(200)]
    rows = ranked(spark.createDataFrame([(v,) for v in values], "v double"), "v").collect()
    assert [r.v for r in sorted(rows, key=lambda r: r.rank)] == sorted(values, reverse=True)


def test_close_names(spark):
    # Made-up names: misspelt, swapped, reordered, too short, too common and unrelated ones.
    named = {"a": "Marta Holgersen", "b": "marta holgerson", "c": "Holgersen, Marta", "d": "Matra Holgersen", "e": "Jon A", "f": "Jon B",
             "g": "Someone Else", "h": None, "i": "", "j": "Marta Helgerzon"}
    rows = [(u, n, p) for u, n in named.items() for p in ("x", f"only {u}")]
    rows += [(f"many{i}", "Happy Customer", "x") for i in range(9)] + [("", "Marta Holgersen", "x"), ("a", "Marta Holgerson", "y")]
    found = same_person_accounts(spark.createDataFrame(rows, "user_id string, profile_name string, product_id string")).collect()
    assert {(r.user_a, r.user_b): (r.edits, r.common_products) for r in found} == {
        ("a", "b"): (0, 1), ("a", "c"): (0, 1), ("a", "d"): (2, 1), ("b", "c"): (1, 1), ("c", "d"): (2, 1)}

"""Similar products, frequent sets and pair counts under corrections, against plain counts on made-up rows."""

import random
from itertools import combinations

import pytest

from reviewlens.operators.itemsets import frequent_product_sets
from reviewlens.operators.similarity import leading_reviewers, products_sharing_reviewers
from reviewlens.plans import pair_updates
from reviewlens.sources.lines import LINE_SCHEMA


def made_up_edges(seed, users=60, products=12):
    rng = random.Random(seed)
    return {(f"u{u}", f"p{p}") for u in range(users) for p in range(products) if rng.random() < rng.choice([0.05, 0.5])}


def reviewers(edges):
    out = {}
    for u, p in edges:
        out.setdefault(p, set()).add(u)
    return out


@pytest.mark.parametrize("percent", [10, 30, 60])
def test_similar_products_match_all_pairs(spark, percent):
    edges = made_up_edges(percent) | {(f"fan{i}", p) for i in range(9) for p in ("twin a", "twin b")} | {("one", "single")}
    by = reviewers(edges)
    want = {(a, b): len(by[a] & by[b]) for a, b in combinations(sorted(by), 2)
            if len(by[a] & by[b]) >= 2 and 100 * len(by[a] & by[b]) >= percent * len(by[a] | by[b])}
    table = spark.createDataFrame(sorted(edges) * 2, "user_id string, product_id string")
    found = products_sharing_reviewers(table, percent).collect()
    assert {(r.product_a, r.product_b): r.common_users for r in found} == want
    assert len(found) == len(want) > 0


def test_few_reviewers_are_indexed(spark):
    # Every product has nine reviewers of its own and shares one with all others.
    rows = [(f"u{p}-{k}", f"p{p}") for p in range(20) for k in range(9)] + [("everyone", f"p{p}") for p in range(20)]
    assert leading_reviewers(spark.createDataFrame(rows, "user_id string, product_id string"), 50, 2).count() == 0


def test_frequent_sets_match_all_subsets(spark):
    edges = made_up_edges(7, 40, 8) | {(f"r{i}", f"p{p}") for i in range(4) for p in range(6)}
    by, total = reviewers(edges), len({u for u, _ in edges})
    common = {s: len(set.intersection(*(by[p] for p in s))) for k in range(3, 9) for s in combinations(sorted(by), k)}
    table = spark.createDataFrame(sorted(edges) * 2, "user_id string, product_id string")
    for one_in, least in ((2000, 3), (5, -(-total // 5))):
        found = frequent_product_sets(table, one_in=one_in).collect()
        assert {tuple(r.products): r.common_users for r in found} == {s: n for s, n in common.items() if n >= max(3, least)}
    assert max(len(r.products) for r in frequent_product_sets(table).collect()) >= 6
    assert frequent_product_sets(table.limit(0)).count() == 0


def counts(spark, state):
    return {(r.product_a, r.product_b): r.common_users for r in pair_updates.read_pair_counts(spark, state).collect()}


def test_pair_counts_follow_corrections_in_any_order(spark, tmp_path):
    rng = random.Random(9)
    files = {f"f{k}": [(100 * k + i, f"{rng.randrange(25)},{rng.choice(['', 'a', 'b', 'c', 'd'])},{rng.choice(['u', 'v', 'w', ''])},n,0,0,5,7,s,t")
                       for i in range(20)] for k in range(3)}
    latest = {}
    for name, lines in sorted(files.items()):
        for _, value in lines:
            latest[value.split(",")[0]] = value.split(",")[1:3]
    by = reviewers({(u, p) for p, u in latest.values() if p and u})
    want = {(a, b): len(by[a] & by[b]) for a, b in combinations(sorted(by), 2) if by[a] & by[b]}
    for name, order in (("forward", ["f0", "f1", "f2"]), ("mixed", ["f2", "f0", "f2", "f1"])):
        state = f"{tmp_path}/{name}"
        for f in order:
            lines = spark.createDataFrame([(i, f, v) for i, v in files[f]], LINE_SCHEMA)
            pair_updates.update_pair_counts(spark, state, lines)
        assert counts(spark, state) == want


def test_stopped_update_is_ignored(spark, tmp_path):
    state = str(tmp_path / "state")
    lines = spark.createDataFrame([(i, "f", f"{i},p{i},u,n,0,0,5,7,s,t") for i in range(3)], LINE_SCHEMA)
    # A stopped update has no marker.
    spark.createDataFrame([(1, "f", 1, "x", "u")], pair_updates.REVIEW_SCHEMA).write.parquet(f"{state}/update-00000000/reviews")
    pair_updates.update_pair_counts(spark, state, lines)
    assert counts(spark, state) == {("p0", "p1"): 1, ("p0", "p2"): 1, ("p1", "p2"): 1}

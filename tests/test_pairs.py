"""Pair generation, skew handling and first pairs against brute force."""

from collections import Counter
from itertools import product as cartesian

from pyspark.sql import functions as F

from reviewlens.operators import pairs
from reviewlens.operators.skew import join_per_key
from reviewlens.plans.tables import review_rows


def kept_rows(spark, folder):
    return review_rows(spark, folder).where(
        "product_id is not null and product_id <> '' and user_id is not null and user_id <> ''")


def brute_bag(rows):
    by_user = {}
    for u, p in rows:
        by_user.setdefault(u, []).append(p)
    bag = Counter()
    for u, ps in by_user.items():
        for a, b in cartesian(ps, ps):
            if a < b:
                bag[(u, a, b)] += 1
    return bag


def test_blocked_pairs_equal_plain_self_join(spark, sf001):
    edges = pairs.distinct_edges(kept_rows(spark, sf001))
    plain = Counter(tuple(r) for r in pairs.self_pairs(edges, block_size=10_000).collect())
    blocked = Counter(tuple(r) for r in pairs.self_pairs(edges, block_size=3).collect())
    assert plain == blocked and sum(plain.values()) > 0


def test_pair_bag_and_row_counts(spark, odd):
    df = kept_rows(spark, odd)
    local = [(r.user_id, r.product_id) for r in df.select("user_id", "product_id").collect()]
    bag = brute_bag(local)
    assert Counter(tuple(r) for r in pairs.user_product_pairs(df).collect()) == bag
    per_pair = Counter()
    for (u, a, b), n in bag.items():
        per_pair[(a, b)] += n
    assert {(r.product_a, r.product_b): r.pair_rows for r in pairs.pair_row_counts(df).collect()} == dict(per_pair)


def test_skewed_join_equals_plain_join(spark, sf001):
    rows = kept_rows(spark, sf001).select("user_id", "product_id", "review_id")
    per_user = rows.groupBy("user_id").agg(F.max("product_id").alias("top"))
    salted = join_per_key(rows, per_user, "user_id", ["product_id", "review_id"], threshold=5, salts=7)
    plain = rows.join(per_user, "user_id")
    assert Counter(tuple(sorted(r.asDict().items())) for r in salted.collect()) == \
        Counter(tuple(sorted(r.asDict().items())) for r in plain.collect())


def test_first_pair_is_in_review_order(spark):
    # Made-up reviews: U1 reviews P2, P3, then P1; U2's greatest product comes first.
    df = spark.createDataFrame(
        [(1, "U1", "P2"), (2, "U1", "P3"), (3, "U1", "P1"), (4, "U2", "P9"), (5, "U2", "P5"),
         (6, "U2", "P7"), (7, "U3", "P1"), (8, "U3", "P1"), (None, "U4", "P2"), (9, "U4", "P3")],
        "review_id bigint, user_id string, product_id string")
    got = {r.user_id: (r.product_a, r.product_b) for r in pairs.first_pair_per_user(df).collect()}
    assert got == {"U1": ("P2", "P3"), "U2": ("P5", "P9"), "U4": ("P2", "P3")}


def brute_first_pair(entries):
    ordered = [p for _, p in sorted(entries, key=lambda e: ((e[0] is None, e[0] or 0), e[1]))]
    top = max(ordered)
    a = next((p for p in ordered if p < top), None)
    if a is None:
        return None
    return a, next(p for p in ordered if p > a)


def test_first_pairs_match_brute_force(spark, odd):
    df = review_rows(spark, odd).where("user_id is not null and product_id is not null")
    by_user = {}
    for r in df.select("review_id", "user_id", "product_id").collect():
        by_user.setdefault(r.user_id, []).append((r.review_id, r.product_id))
    want = {u: fp for u, e in by_user.items() if (fp := brute_first_pair(e))}
    got = {r.user_id: (r.product_a, r.product_b) for r in pairs.first_pair_per_user(df).collect()}
    assert got == want
    counts = pairs.first_pair_user_counts(df).agg(F.sum("users")).first()[0]
    assert counts == pairs.multi_product_users(df).count()


def test_duplicated_input_keeps_distinct_counts(spark, sf0001):
    df = kept_rows(spark, sf0001)
    once = {tuple(r) for r in pairs.common_users_per_pair(df).collect()}
    twice = {tuple(r) for r in pairs.common_users_per_pair(df.unionByName(df)).collect()}
    assert once == twice


def test_report_projections_read_only_their_columns(spark, sf0001):
    from reviewlens.operators.filters import project_review_fields
    rows = review_rows(spark, sf0001)
    assert project_review_fields(rows, "pairs").columns == ["user_id", "product_id"]
    plan = project_review_fields(rows, "scores")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_id:string,score:int,review_time:bigint>" in plan


def test_rows_are_shuffled_once_to_meet_their_values(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("key"), "id").checkpoint()
    values = rows.groupBy("key").agg(F.max("id").alias("most"))
    plan = join_per_key(rows, values, "key", ["id"], threshold=100)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2 and plan.count("SortMergeJoin") <= 1

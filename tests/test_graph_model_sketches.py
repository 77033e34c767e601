"""Components against union-find; sketch error bounds; held-out model accuracy."""

from pyspark.sql import functions as F

from reviewlens.operators import components as connected
from reviewlens.plans import components, epoch, model, sketches
from reviewlens.plans.tables import review_rows


def union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_components_match_union_find(spark, sf0001):
    rows = review_rows(spark, sf0001).where(
        "product_id is not null and product_id <> '' and user_id is not null and user_id <> ''")
    edges = [(r.user_id, r.product_id) for r in rows.collect()]
    find = union_find_components([("p:" + p, "u:" + u) for u, p in edges])
    groups = {}
    for _, p in edges:
        groups.setdefault(find("p:" + p), set()).add(p)
    want = {p: min(ps) for ps in groups.values() for p in ps}
    got = {r.product_id: r.component for r in components.co_review_components(rows).collect()}
    assert got == want


def test_only_changed_labels_are_sent(spark, monkeypatch):
    sent, plain = [], connected.salted_values

    def counted(per_key, *args):
        sent.append(per_key.count())
        return plain(per_key, *args)

    monkeypatch.setattr(connected, "salted_values", counted)
    links = spark.createDataFrame([(f"n{i:02}", f"n{i + 1:02}") for i in range(30)] + [("x", "y")], "src string, dst string")
    nodes = links.selectExpr("src as node").union(links.selectExpr("dst as node"))
    found = connected.connected_components(nodes, links).collect()
    assert {r.node: r.component for r in found} == {f"n{i:02}": "n00" for i in range(31)} | {"x": "x", "y": "x"}
    assert sent[0] == 33 and sent[-1] < 33


def test_components_of_a_long_chain(spark):
    # Made-up chain P00-U00-P01-U01-...: one component whose label must travel far.
    data = []
    for i in range(40):
        data += [(f"U{i:02d}", f"P{i:02d}"), (f"U{i:02d}", f"P{i + 1:02d}")]
    data.append(("U99", "P99"))
    df = spark.createDataFrame(data, "user_id string, product_id string")
    got = {r.product_id: r.component for r in components.co_review_components(df).collect()}
    assert set(got.values()) == {"P00", "P99"} and got["P40"] == "P00"
    strong = {r.product_id: r.component for r in components.co_review_components(df, min_users=2).collect()}
    assert strong == {p: p for p in got}


def test_pair_estimates_within_bounds(spark, sf001):
    exact = {(r.product_a, r.product_b): r.common_users
             for r in epoch.product_pair_common_users(spark, sf001).collect()}
    est = {(r.product_a, r.product_b): r.common_users_est
           for r in sketches.approx_common_users_per_pair(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(v >= 1 and abs(v - exact[k]) <= max(2, 0.15 * exact[k]) for k, v in est.items())
    volume = sketches.approx_distinct_pair_count(spark, sf001).first()
    assert abs(volume.n_pairs_est - len(exact)) <= 0.03 * len(exact)


def test_top_word_estimates_within_bounds(spark, sf001):
    counts = {}
    for r in epoch.word_counts_by_year(spark, sf001).collect():
        counts.setdefault(r.year, {})[r.word] = r.word_count
    est = sketches.approx_top_words_per_year(spark, sf001).collect()
    for year, words in counts.items():
        n = sum(words.values())
        c10 = sorted(words.values(), reverse=True)[9] if len(words) >= 10 else 0
        returned = {r.word: r.word_count_est for r in est if r.year == year}
        assert len(returned) <= 10
        for w, e in returned.items():
            assert abs(e - words.get(w, 0)) <= 0.001 * n and words.get(w, 0) >= c10 - 0.002 * n
        assert all(w in returned for w, c in words.items() if c > c10 + 0.002 * n)


def test_summary_model_beats_majority(spark, sf001):
    quality = model.summary_positive_model_quality(spark, sf001).first()
    assert quality.accuracy >= quality.majority_baseline + 0.02
    preds = model.summary_positive_model(spark, sf001)
    assert preds.where((F.col("p_positive") >= 0.5) != F.col("predicted_positive")).count() == 0
    assert preds.where(F.pmod("review_id", F.lit(5)) != 0).count() == 0
    assert preds.count() == preds.select("review_id").distinct().count()

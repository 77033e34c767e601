"""Hand-written rows for the further review questions and the table of current reviews."""

from reviewlens.plans import current, insights, recommendations
from reviewlens.sources.lines import LINE_SCHEMA

SCHEMA = ("review_id long, product_id string, user_id string, helpfulness_numerator int, helpfulness_denominator int, "
          "score int, review_time long, summary string")
DAY_2010 = 1262304000


def reviews(spark):
    rows = [(1, "a", "u", 1, 2, 5, DAY_2010, "Good, good tea"), (1, "a", "u", 1, 2, 5, DAY_2010, "Good, good tea"),
            (2, "b", "u", 3, 2, 1, DAY_2010, "bad tea"), (3, "a", "v", 0, 6, None, DAY_2010 - 1, "good"),
            (4, "b", "v", None, 2, 3, DAY_2010, None), (5, "c", "v", 0, 0, -1, DAY_2010, "tea"), (6, "", "w", 1, 1, 2, None, "")]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_helpful_votes(spark):
    assert rows_of(insights.helpfulness_share(reviews(spark))) == [("a", 2009, 0, 6, 0.0), ("a", 2010, 2, 4, 0.5)]


def test_reviewer_activity(spark):
    assert rows_of(insights.reviewer_activity(reviews(spark))) == [("u", 2010, 2, 2), ("v", 2009, 1, 1), ("v", 2010, 2, 2)]


def test_words_by_score(spark):
    assert rows_of(insights.word_scores(reviews(spark))) == [("bad", 1, 1.0), ("good", 2, 5.0), ("tea", 3, 11 / 3)]


def test_similar_products(spark):
    assert rows_of(insights.most_similar_products(reviews(spark), k=1)) == [
        ("a", 1, "b", 2, 1.0), ("b", 1, "a", 2, 1.0), ("c", 1, "a", 1, 0.5)]


def test_recommendations_follow_taste_and_skip_known_products(spark):
    # Made-up reviewers: half love tea and hate coffee, the other half the reverse. Each leaves one of both out.
    rows = [(u * 10 + p, f"{kind}{p}", f"u{u}", 0, 0, 5 if (kind == "tea") == (u % 2 == 0) else 1, DAY_2010, "s")
            for u in range(12) for kind in ("tea", "coffee") for p in range(4) if p != u % 4]
    rows.append((999, "tea0", "silent", 0, 0, None, DAY_2010, "s"))
    found = recommendations.recommend_products(spark.createDataFrame(rows, SCHEMA)).collect()
    for u in range(12):
        own = sorted((r for r in found if r.user_id == f"u{u}"), key=lambda r: r.rank)
        liked, other = ("tea", "coffee") if u % 2 == 0 else ("coffee", "tea")
        assert [r.product_id for r in own] == [f"{liked}{u % 4}", f"{other}{u % 4}"]
        assert 5 >= own[0].expected_score > own[1].expected_score >= 1
    assert {r.product_id for r in found if r.user_id == "silent"} == {r[1] for r in rows} - {"tea0"}
    assert recommendations.recommend_products(spark.createDataFrame([], SCHEMA)).count() == 0


def test_recommendations_go_on_after_known_products(spark):
    # Made-up reviews: each product has one fan of its own; one reviewer knows the ten best, without a score.
    rows = [(p, f"p{p:02}", f"fan{p:02}", 0, 0, 5 if p < 12 else 4, DAY_2010, "s") for p in range(14)]
    rows += [(100 + p, f"p{p:02}", "expert", 0, 0, None, DAY_2010, "s") for p in range(10)]
    found = recommendations.recommend_products(spark.createDataFrame(rows, SCHEMA)).collect()
    named = lambda user: [r.product_id for r in sorted(found, key=lambda r: r.rank) if r.user_id == user]
    assert named("fan00") == [f"p{p:02}" for p in range(1, 11)]
    assert named("expert") == ["p10", "p11", "p12", "p13"]


def test_opposite_products_do_not_push_out_similar_ones(spark):
    rows = [("u", "p", 2.0), ("u", "opposite", -2.0), ("v", "p", 1.0), ("v", "similar", 1.0)]
    found = recommendations.related_products(spark.createDataFrame(rows, "user_id string, product_id string, surprise double"), 1)
    assert {r.other_id for r in found.where("product_id = 'p'").collect()} == {"opposite", "similar"}


def test_late_lines(spark):
    line = "1,p,u,n,0,0,5,2010-01-31,s,t"
    table = spark.createDataFrame([(1, "incoming/2011/02/f.csv", line), (2, "incoming/2011/01/f.csv", line),
                                   (3, "elsewhere/f.csv", line), (4, "incoming/2019/02/f.csv", "too,short"),
                                   (5, "incoming/2011/02/f.csv", line.replace("2010", "300000000"))], LINE_SCHEMA)
    assert [(r.line_id, r.delay_months) for r in insights.late_lines(table, "iso").collect()] == [(1, 13)]


def test_current_reviews_do_not_depend_on_the_order_of_files(spark, tmp_path):
    line = "{},p,u,n,0,0,{},7,s,t"
    files = {"f1": [(1, line.format(1, 5)), (2, line.format(2, 4)), (3, "Id,p,u,n,0,0,5,7,s,t")],
             "f2": [(4, line.format(1, "x")), (5, line.format(3, 1))], "f3": [(6, line.format(2, 1)), (7, line.format(2, 2))]}
    for name, order in (("forward", ["f1", "f2", "f3"]), ("back", ["f3", "f2", "f1", "f2"])):
        for f in order:
            lines = spark.createDataFrame([(i, f, v) for i, v in files[f]], LINE_SCHEMA)
            table = current.update_current(spark, f"{tmp_path}/{name}", lines)
        assert rows_of(table.select("review_id", "file_name", "line_id", "score")) == [
            (1, "f2", 4, None), (2, "f3", 7, 2), (3, "f2", 5, 1)]

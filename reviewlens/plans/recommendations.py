"""Products that a reviewer has not reviewed yet but would probably score highest.

The expected score of a product is the overall mean, plus how much better the
product and how much kinder the reviewer is than usual, plus how far the
reviewer's scores of related products lie from such an estimate. Products are
related when reviewers of both are surprised by both in the same way, or in
opposite ways. Candidates are the products most related to what the reviewer
knows, and as many of the best ones overall as can still be among the
reviewer's first, so reviewers and products are never all paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.filters import filter_required_fields
from reviewlens.operators.pairs import distinct_edges, self_pairs
from reviewlens.operators.skew import join_per_key
from reviewlens.plans.tables import review_rows
from reviewlens.session import fresh_work_dir

# Reviews that a product or reviewer needs before its own mean outweighs the usual one.
PRIOR_REVIEWS = 5
RELATED_PRODUCTS = 20


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared work folder: several later steps use it, and start from there."""
    path = fresh_work_dir(df.sparkSession, "recommendations")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def related_products(surprises: DataFrame, k: int) -> DataFrame:
    """For every product, the k others whose surprises go most with its own and the k that go most against it.

    Columns: product_id, other_id, relation.
    """
    def total(a: str, b: str) -> Column:
        return F.sum(F.col(f"surprise_{a}") * F.col(f"surprise_{b}"))

    pairs = (self_pairs(surprises, carry=("surprise",)).groupBy("product_a", "product_b")
             .agg((total("a", "b") / (F.sqrt(total("a", "a") * total("b", "b")) + 1)).alias("relation")))
    ways = [pairs.select(F.col(a).alias("product_id"), F.col(b).alias("other_id"), F.round("relation", 6).alias("relation"))
            for a, b in (("product_a", "product_b"), ("product_b", "product_a"))]
    order = Window.partitionBy("product_id", F.col("relation") > 0).orderBy(F.abs("relation").desc(), "other_id")
    return ways[0].unionByName(ways[1]).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")


def _places(quality: DataFrame) -> DataFrame:
    """product_id, better and its place among all products, 1 for the best; no task ranks them all."""
    order = [F.round("better", 6).desc(), F.col("product_id")]
    parts = _written(quality.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.withColumn("inside", inside).join(offsets, "part").select(
        "product_id", "better", (F.col("before") + F.col("inside")).alias("place"))


def recommend_products(reviews: DataFrame, k: int = 10, related: int = RELATED_PRODUCTS) -> DataFrame:
    """Up to ``k`` products per reviewer: user_id, rank, product_id, expected_score (1 to 5).

    Scores outside 1-5 teach nothing, but their products count as known. Several
    scores of one reviewer for one product are averaged.
    """
    named = filter_required_fields(reviews)
    known = distinct_edges(named)
    scores = named.where(F.col("score").between(1, 5)).groupBy("user_id", "product_id").agg(F.avg("score").alias("score"))
    mean = F.lit(scores.agg(F.avg("score")).first()[0])

    products = _written(scores.groupBy("product_id").agg(
        (F.sum(F.col("score") - mean) / (F.count(F.lit(1)) + PRIOR_REVIEWS)).alias("better"), F.count(F.lit(1)).alias("n")))
    quality = products.select("product_id", "better")
    rated = _written(join_per_key(scores, quality, "product_id", ["user_id"], products.select("product_id", "n")))
    users = _written(rated.groupBy("user_id").agg(
        (F.sum(F.col("score") - mean - F.col("better")) / (F.count(F.lit(1)) + PRIOR_REVIEWS)).alias("kinder"),
        F.count(F.lit(1)).alias("n")))
    kindness = users.select("user_id", "kinder")
    surprises = _written(join_per_key(rated, kindness, "user_id", ["product_id"], users.select("user_id", "n"))
                 .select("user_id", "product_id", "kinder",
                         (F.col("score") - mean - F.col("better") - F.col("kinder")).alias("surprise")))

    # Votes and places carry all that the expected score needs, so candidates meet once and are joined with nothing afterwards.
    relations = _written(related_products(surprises, related))
    near = join_per_key(relations, quality.withColumnRenamed("product_id", "other_id"), "other_id", ["product_id"]).groupBy("product_id").agg(
        F.collect_list(F.struct(F.col("other_id").alias("product_id"), "relation", "better")).alias("near"))
    votes = (join_per_key(surprises, near, "product_id", ["user_id"], products.select("product_id", "n"))
             .select("user_id", "kinder", "surprise", F.inline("near")))
    personal = _written(votes.groupBy("user_id", "product_id").agg(
        (F.sum(F.col("relation") * F.col("surprise")) / (F.sum(F.abs("relation")) + 1)).alias("taste"),
        F.max("better").alias("better"), F.max("kinder").alias("kinder")))
    # Known products and those that taste puts lower leave their places to the next best ones.
    skipped = personal.where(F.round("taste", 6) < 0).select("user_id")
    reach = (known.select("user_id").unionByName(skipped).withColumn("more", F.lit(1))
             .unionByName(kindness.withColumn("more", F.lit(0)), allowMissingColumns=True)
             .groupBy("user_id").agg((F.sum("more") + k).alias("reach"), F.max("kinder").alias("kinder")))
    wanted = reach.select("user_id", "kinder", F.explode(F.sequence(F.lit(1).cast("long"), "reach")).alias("place"))
    overall = (join_per_key(wanted, _written(_places(quality)), "place", ["user_id"])
               .select("user_id", "product_id", F.lit(0.0).alias("taste"), "better", "kinder"))

    complete = (personal.unionByName(overall).unionByName(known.withColumn("known", F.lit(True)), allowMissingColumns=True)
                .groupBy("user_id", "product_id").agg(F.sum("taste").alias("taste"), F.max("better").alias("better"),
                                                      F.max("kinder").alias("kinder"), F.max("known").alias("known"))
                .where(F.col("known").isNull()))
    expected = mean + F.col("better") + F.coalesce("kinder", F.lit(0.0)) + F.col("taste")
    order = Window.partitionBy("user_id").orderBy(F.desc("expected_score"), "product_id")
    return (complete.select("user_id", "product_id", F.round(expected, 6).alias("expected_score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "rank", "product_id",
                    F.greatest(F.lit(1.0), F.least(F.lit(5.0), "expected_score")).alias("expected_score")))


def reviewer_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_products(review_rows(spark, tables_dir))

"""Clusters of products linked by shared reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.components import connected_components
from reviewlens.operators.filters import filter_required_fields
from reviewlens.operators.pairs import common_users_per_pair
from reviewlens.operators.skew import join_per_key
from reviewlens.plans.tables import review_rows


def co_review_components(reviews: DataFrame, min_users: int = 1) -> DataFrame:
    """(product_id, component): component is the smallest product id of its cluster.

    With ``min_users=1`` two products are linked exactly when they share a
    reviewer. Each reviewer is then replaced by a star that links each of
    their products to their smallest product: a product graph with one edge
    per (reviewer, product), so no pairs are generated and reviewers never
    enter the iterative part. Higher thresholds link products through the
    pair report's rows.
    """
    kept = filter_required_fields(reviews).select("user_id", "product_id")
    products = kept.select(F.col("product_id").alias("node")).distinct()
    if min_users <= 1:
        edges = kept.distinct()
        per_user = edges.groupBy("user_id").agg(F.min("product_id").alias("hub"), F.count(F.lit(1)).alias("n"))
        stars = join_per_key(edges, per_user.select("user_id", "hub"), "user_id", ["product_id"],
                             key_counts=per_user.select("user_id", "n"))
        links = stars.select(F.col("product_id").alias("src"), F.col("hub").alias("dst"))
    else:
        pairs = common_users_per_pair(kept, min_users)
        links = pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"))
    labels = connected_components(products, links)
    return labels.select(F.col("node").alias("product_id"), F.col("component"))


def product_co_review_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co_review_components(review_rows(spark, tables_dir))

"""Sketch-based estimates of the pair and word reports.

* Per-pair reviewer counts use theta sketches: exact below 2^lg_k distinct
  reviewers (where most pairs are) and a bounded-size sample above, so the
  count needs no (pair, reviewer) shuffle.
* Frequent words use Spark's ``approx_top_k`` (a mergeable frequent-items
  sketch) per year, merged map-side like any partial aggregate.
* The number of distinct pairs is estimated with a HyperLogLog sketch over
  pair hashes: pairs are generated and hashed in place, and only one small sketch
  per task is shuffled, which makes it a cheap way to size the exact report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.filters import filter_required_fields
from reviewlens.operators.pairs import distinct_edges, self_pairs
from reviewlens.plans.epoch import dated_summaries, epoch_reviews
from reviewlens.operators.words import words_by_year


def estimated_common_users(reviews: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per pair, a theta-sketch estimate of the distinct reviewers it shares (at least 1)."""
    kept = distinct_edges(filter_required_fields(reviews))
    pairs = self_pairs(kept)
    est = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_k))
    return (pairs.groupBy("product_a", "product_b")
                 .agg(F.greatest(F.round(est).cast("bigint"), F.lit(1).cast("bigint")).alias("common_users_est")))


def estimated_top_words(reviews: DataFrame, k: int = 10, min_year: int = 1999,
                        tracked: int = 10_000) -> DataFrame:
    """Approximate k most frequent summary words per year, ranked by estimate then word."""
    tokens = words_by_year(dated_summaries(reviews, min_year))
    candidates = max(k * 4, k)
    sketched = tokens.groupBy("year").agg(F.call_function("approx_top_k", F.col("word"), F.lit(candidates), F.lit(tracked)).alias("_top"))
    items = sketched.select("year", F.explode("_top").alias("_it")).select(
        F.col("year").cast("int").alias("year"), F.col("_it.item").alias("word"),
        F.col("_it.count").cast("bigint").alias("word_count_est"))
    w = Window.partitionBy("year").orderBy(F.desc("word_count_est"), F.asc("word"))
    return (items.withColumn("rank", F.row_number().over(w).cast("int"))
                 .where(F.col("rank") <= k))


def estimated_pair_volume(reviews: DataFrame, lg_k: int = 14) -> DataFrame:
    """One row: estimated distinct product pairs and distinct reviewers.

    HyperLogLog sketches with 2^lg_k buckets (about 0.8% relative error at
    the default) are built per task and merged; NULLs are skipped, so one
    aggregate over the tagged union counts both.
    """
    kept = distinct_edges(filter_required_fields(reviews))
    pair_hashes = self_pairs(kept).select(F.xxhash64("product_a", "product_b").alias("_pair"),
                                          F.lit(None).cast("string").alias("_user"))
    users = kept.select(F.lit(None).cast("bigint").alias("_pair"), F.col("user_id").alias("_user"))
    both = pair_hashes.unionByName(users)
    return both.agg(F.hll_sketch_estimate(F.hll_sketch_agg("_pair", lg_k)).alias("n_pairs_est"),
                    F.hll_sketch_estimate(F.hll_sketch_agg("_user", lg_k)).alias("n_users_est"))


def approx_common_users_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimated_common_users(epoch_reviews(spark, tables_dir))


def approx_top_words_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimated_top_words(epoch_reviews(spark, tables_dir))


def approx_distinct_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimated_pair_volume(epoch_reviews(spark, tables_dir))

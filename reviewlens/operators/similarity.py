"""Products whose reviewers overlap by a given share, without comparing all pairs.

Similarity is the share of common reviewers among all reviewers of two products.
Reviewers are put in one order, those of the fewest products first. Two products
can only be similar enough if they share one of their first reviewers: with n
reviewers, of whom m must be shared, one of the first n - m + 1. Only these enter
the index that proposes pairs, so reviewers of very many products, who would
propose most pairs, hardly ever do. Full reviewer lists then decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.pairs import distinct_edges, self_pairs
from reviewlens.operators.skew import join_per_key

# Reviewers of equally many products are ordered by bucket. The index takes whole
# buckets, so none of a product's reviewers need to be sorted.
ORDER_BUCKETS = 256


def leading_reviewers(edges: DataFrame, min_percent: int, min_users: int, user: str = "user_id",
                      product: str = "product_id") -> DataFrame:
    """(user, product, n) for the reviewers by whom a product can meet all products similar to it.

    ``n`` is the product's number of reviewers.
    """
    degree = edges.groupBy(user).agg(F.count(F.lit(1)).alias("_d"))
    placed = (join_per_key(edges, degree, user, [product], degree, "_d")
              .withColumn("_bucket", F.pmod(F.xxhash64(user), F.lit(ORDER_BUCKETS))))
    groups = placed.groupBy(product, "_d", "_bucket").agg(F.count(F.lit(1)).alias("_m"))
    whole = Window.partitionBy(product)
    earlier = whole.orderBy("_d", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shared = F.greatest(F.lit(min_users), F.ceil(F.col("n") * min_percent / 100 - 1e-9))
    leading = (groups.withColumn("n", F.sum("_m").over(whole)).withColumn("_before", F.coalesce(F.sum("_m").over(earlier), F.lit(0)))
               # Reviewers of a single product come first, but meet no other product.
               .where((F.col("_before") < F.col("n") - shared + 1) & (F.col("_d") > 1))
               .select(product, "_d", "_bucket", "n"))
    return placed.join(leading, [product, "_d", "_bucket"]).select(user, product, "n")


def products_sharing_reviewers(reviews: DataFrame, min_percent: int = 10, min_users: int = 2, user: str = "user_id",
                               product: str = "product_id") -> DataFrame:
    """Pairs of products that share ``min_percent`` of their reviewers, and ``min_users`` at least.

    Columns: product_a, product_b (greater than product_a), common_users, similarity.
    """
    edges = distinct_edges(reviews, user, product)
    index = leading_reviewers(edges, min_percent, min_users, user, product)
    proposed = (self_pairs(index, user, product, carry=("n",))
                .where(100 * F.least("n_a", "n_b") >= min_percent * F.greatest("n_a", "n_b"))
                .select("product_a", "product_b", "n_a", "n_b").distinct())
    # The smaller product's reviewers are looked up among those of the larger one.
    smaller = F.when(F.col("n_a") <= F.col("n_b"), F.col("product_a")).otherwise(F.col("product_b"))
    larger = F.when(F.col("n_a") <= F.col("n_b"), F.col("product_b")).otherwise(F.col("product_a"))
    asked = join_per_key(edges, proposed.withColumn(product, smaller).withColumn("_larger", larger), product, [user])
    common = (asked.drop(product).withColumnRenamed("_larger", product).join(edges, [user, product])
              .groupBy("product_a", "product_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("common_users")))
    union = F.col("n_a") + F.col("n_b") - F.col("common_users")
    return (common.where((100 * F.col("common_users") >= min_percent * union) & (F.col("common_users") >= min_users))
            .select("product_a", "product_b", "common_users", (F.col("common_users") / union).alias("similarity")))

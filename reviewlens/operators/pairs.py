"""Product pairs through shared reviewers.

The only expensive step of the pair reports is pair generation: a reviewer
with d products yields d(d-1)/2 pairs, and power reviewers keep growing with
the data. Pairs are therefore generated by a blocked self-join:

* every reviewer's products are split into ``ceil(d / block_size)`` blocks by
  a hash of the product;
* the join key is (reviewer, block of the smaller product, block of the
  larger product), so each unordered pair meets in exactly one key;
* a reviewer below ``block_size`` products has a single block and joins on
  (reviewer, 0, 0), which is the plain self-join.

No reviewer's products are ever collected into one row or one task; a heavy
reviewer's d^2/2 pairs are spread over (d / block_size)^2 join keys. Every
reviewer above ``block_size`` is split, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.skew import hot_keys, join_per_key

# Distinct products per reviewer above which the reviewer's pairs are split
# into several join keys.
DEFAULT_BLOCK_SIZE = 2048


def distinct_edges(df: DataFrame, user: str = "user_id", product: str = "product_id") -> DataFrame:
    """Distinct (reviewer, product) edges; repeats and repeat reviews collapse."""
    return df.select(user, product).distinct()


def self_pairs(edges: DataFrame, user: str = "user_id", product: str = "product_id",
               carry: tuple[str, ...] = (), block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every (user, product_a, product_b) with product_a < product_b from distinct edges.

    ``edges`` must hold each (user, product) once. Columns in ``carry`` come
    out as ``<name>_a`` and ``<name>_b``.
    """
    degree = edges.groupBy(user).agg(F.count(F.lit(1)).alias("_d"))
    blocked = hot_keys(degree, user, "_d", block_size)
    e = (edges.join(blocked, user, "left")
              .withColumn("_nb", F.coalesce(F.ceil(F.col("_d") / F.lit(block_size)), F.lit(1)).cast("int"))
              .withColumn("_blk", F.pmod(F.xxhash64(F.col(product)), F.col("_nb").cast("bigint")).cast("int")))
    every_block = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = e.select(user, F.col(product).alias("product_a"), *[F.col(c).alias(f"{c}_a") for c in carry],
                    F.col("_blk").alias("_i"), every_block.alias("_j"))
    right = e.select(user, F.col(product).alias("product_b"), *[F.col(c).alias(f"{c}_b") for c in carry],
                     every_block.alias("_i"), F.col("_blk").alias("_j"))
    return (left.join(right, [user, "_i", "_j"])
                .where(F.col("product_a") < F.col("product_b"))
                .drop("_i", "_j"))


def common_users_per_pair(df: DataFrame, min_users: int = 1, user: str = "user_id",
                          product: str = "product_id") -> DataFrame:
    """Distinct reviewers per product pair, pairs with at least ``min_users``.

    Edges are deduplicated first, so each reviewer gives a pair once and a
    plain count equals the distinct count.
    """
    pairs = self_pairs(distinct_edges(df, user, product), user, product)
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("common_users"))
    if min_users > 1:
        counted = counted.where(F.col("common_users") >= min_users)
    return counted


def _edges_with_multiplicity(df: DataFrame, user: str, product: str) -> DataFrame:
    return df.groupBy(user, product).agg(F.count(F.lit(1)).alias("m"))


def user_product_pairs(df: DataFrame, user: str = "user_id", product: str = "product_id") -> DataFrame:
    """The bag of pairs per reviewer: m rows of a and n of b give m*n rows.

    Pairs are generated once per distinct edge pair and only then repeated,
    each side through its own small sequence.
    """
    pairs = self_pairs(_edges_with_multiplicity(df, user, product), user, product, carry=("m",))
    return (pairs.withColumn("_x", F.explode(F.sequence(F.lit(1), F.col("m_a").cast("int"))))
                 .withColumn("_y", F.explode(F.sequence(F.lit(1), F.col("m_b").cast("int"))))
                 .select(user, "product_a", "product_b"))


def pair_row_counts(df: DataFrame, user: str = "user_id", product: str = "product_id") -> DataFrame:
    """Rows of the pair bag per pair: the sum over users of m_a * m_b."""
    pairs = self_pairs(_edges_with_multiplicity(df, user, product), user, product, carry=("m",))
    return (pairs.groupBy("product_a", "product_b")
                 .agg(F.sum(F.col("m_a") * F.col("m_b")).alias("pair_rows")))


def user_baskets(df: DataFrame, order: str = "review_id", user: str = "user_id",
                 product: str = "product_id") -> DataFrame:
    """One row per reviewer with the products of all their rows in review order.

    The basket is the requested output, so its array is as long as the
    reviewer's row count.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(order), F.col(product))))
    return df.groupBy(user).agg(F.transform(entries, lambda e: e[product]).alias("products"))


def multi_product_users(df: DataFrame, user: str = "user_id", product: str = "product_id") -> DataFrame:
    """Reviewers whose rows carry at least two different products."""
    return (df.groupBy(user)
              .agg((F.min(product) < F.max(product)).alias("_multi"))
              .where("_multi")
              .select(user))


def first_pair_per_user(df: DataFrame, order: str = "review_id", user: str = "user_id",
                        product: str = "product_id") -> DataFrame:
    """Each reviewer's first pair in (order, product) order, NULL order values last.

    With p the reviewer's first product, the pair is p and the first product
    greater than p. Where p is the greatest, it is the first other product and p.
    A reviewer's products are joined once with p, skew-safely.
    """
    first_seen = df.groupBy(user, product).agg(F.min(order).alias("_o"))
    position = F.struct(F.col("_o").isNull().alias("null_last"), "_o", product)
    per_user = first_seen.groupBy(user).agg(F.min(position)[product].alias("_first"), F.count(F.lit(1)).alias("n"))
    others = (join_per_key(first_seen, per_user.where("n > 1").select(user, "_first"), user, [F.col(product)],
                           per_user.select(user, "n"))
              .where(F.col(product) != F.col("_first")))
    found = others.groupBy(user, "_first").agg(
        F.min(F.when(F.col(product) > F.col("_first"), position))[product].alias("_greater"),
        F.min(position)[product].alias("_other"))
    return found.select(user, F.when(F.col("_greater").isNull(), F.col("_other")).otherwise(F.col("_first")).alias("product_a"),
                        F.coalesce("_greater", "_first").alias("product_b"))


def first_pair_user_counts(df: DataFrame, order: str = "review_id", user: str = "user_id",
                           product: str = "product_id") -> DataFrame:
    """Per pair, the number of reviewers whose first pair it is."""
    return (first_pair_per_user(df, order, user, product)
            .groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("users")))

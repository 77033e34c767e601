"""Sets of products that many reviewers have in common, found level by level.

A set can only be frequent if all its parts are. So each level starts from the
frequent sets of the one before: for every reviewer, two of them that differ in
their last product make one larger set. What is not frequent is dropped before
the next level, and levels go on until none is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.pairs import distinct_edges, self_pairs
from reviewlens.session import stored


def frequent_product_sets(reviews: DataFrame, min_users: int = 3, one_in: int = 2000, min_size: int = 3,
                          user: str = "user_id", product: str = "product_id") -> DataFrame:
    """Sets of ``min_size`` or more products with enough common reviewers: products, common_users.

    Enough means ``min_users`` and one in ``one_in`` of all reviewers. There is
    no largest size. Repeated reviews count once.
    """
    edges = stored(distinct_edges(reviews, user, product), "set-edges")
    enough = max(min_users, -(-edges.select(user).distinct().count() // one_in))
    # One row per reviewer and set: all its products but the last, and the last.
    held = edges.select(user, F.array().cast("array<string>").alias("others"), F.col(product).alias("last"))
    found: list[DataFrame] = []
    size = 1
    while True:
        counts = stored(held.groupBy("others", "last").agg(F.count(F.lit(1)).alias("common_users"))
                        .where(F.col("common_users") >= enough), "frequent-sets")
        if size >= min_size:
            found.append(counts.select(F.array_append("others", F.col("last")).alias("products"), "common_users"))
        if counts.isEmpty():
            return reduce(DataFrame.unionByName, found) if found else counts.select(F.col("others").alias("products"), "common_users")
        frequent = held.join(counts.drop("common_users"), ["others", "last"])
        keyed = frequent.select(F.struct(user, "others").alias("key"), "last")
        held = stored(self_pairs(keyed, "key", "last").select(
            F.col("key")[user].alias(user), F.array_append(F.col("key")["others"], F.col("product_a")).alias("others"),
            F.col("product_b").alias("last")), "held-sets")
        size += 1

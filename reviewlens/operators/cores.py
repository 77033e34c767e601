"""Tightly knit groups of reviewers: cores of the reviewer-product graph.

In a k-core, every reviewer has k of its products and every product k of its
reviewers. A node's core level is the greatest k whose core holds it. Levels are
found by estimates that only fall: a node's level can be at most h if fewer than
h + 1 of its neighbours have levels above h. When no estimate falls any more,
they are exact. Each round is a grouped count, so no node's neighbours are
collected, however many it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.components import connected_components
from reviewlens.operators.pairs import distinct_edges
from reviewlens.operators.skew import hot_keys, join_per_key, salted_join
from reviewlens.session import stored


def supported_level(edges: DataFrame, node: str, level: str) -> DataFrame:
    """(node, new): the greatest h for which h of the node's edges have a ``level`` of h or more."""
    per_level = edges.groupBy(node, level).agg(F.count(F.lit(1)).alias("_n"))
    at_least = F.sum("_n").over(Window.partitionBy(node).orderBy(F.desc(level)))
    return per_level.select(node, F.least(at_least, F.col(level)).alias("_h")).groupBy(node).agg(F.max("_h").alias("new"))


def core_levels(edges: DataFrame, user: str = "user_id", product: str = "product_id") -> DataFrame:
    """Distinct edges with the core level of both ends, ``user_level`` and ``product_level``."""
    sides = {}
    for node, level in ((user, "user_level"), (product, "product_level")):
        degree = edges.groupBy(node).agg(F.count(F.lit(1)).alias("n"))
        sides[node] = level, degree, stored(hot_keys(degree, node, "n"), "hot-nodes")
    current = edges
    for node, other in ((user, product), (product, user)):
        level, degree, hot = sides[node]
        current = salted_join(current, degree.withColumnRenamed("n", level), node, [other], hot)
    current, before = stored(current, "core-levels"), None
    while True:
        for node, other in ((user, product), (product, user)):
            level, _, hot = sides[node]
            lower = supported_level(current, node, sides[other][0]).withColumnRenamed("new", level)
            current = salted_join(current.drop(level), lower, node, [other], hot)
        current = stored(current, "core-levels")
        # Levels never rise, so equal sums mean equal levels.
        now = current.agg(F.sum("user_level"), F.sum("product_level")).first()
        if now == before:
            return current
        before = now


def reviewer_core_groups(reviews: DataFrame, user: str = "user_id", product: str = "product_id") -> DataFrame:
    """user, core_level, group_id, group_reviewers, group_products, one row per reviewer.

    The group is what a chain of links inside the k-core of the reviewer's own
    level joins to the reviewer, named by its smallest reviewer.
    """
    edges = core_levels(stored(distinct_edges(reviews, user, product), "core-edges"), user, product)
    users = edges.select(user, F.col("user_level").alias("core_level")).distinct()
    # The cores of all levels that some reviewer has, side by side in one graph. Names of reviewers sort first.
    levels = users.groupBy("core_level").agg(F.count(F.lit(1)).alias("_users")).select("core_level")
    inside = edges.select(user, product, F.explode(F.sequence(F.lit(1).cast("long"), F.least("user_level", "product_level")))
                          .alias("core_level")).join(levels, "core_level")
    name = lambda kind, node: F.concat_ws(":", F.lit(kind), "core_level", node)
    links = inside.select(name("a", user).alias("src"), name("b", product).alias("dst"))
    nodes = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
    members = stored(connected_components(nodes, links), "core-members")
    is_user = F.col("node").startswith("a:")
    sizes = members.groupBy("component").agg(F.count(F.when(is_user, 1)).alias("group_reviewers"),
                                             F.count(F.when(~is_user, 1)).alias("group_products"),
                                             F.count(F.lit(1)).alias("_members"))
    own = users.withColumn("node", name("a", user)).join(members, "node")
    grouped = join_per_key(own, sizes.drop("_members"), "component", [user], sizes.select("component", "_members"), "_members")
    group_id = F.regexp_replace("component", r"\Aa:[0-9]+:", "")
    return grouped.select(user, F.col("core_level").cast("int"), group_id.alias("group_id"), "group_reviewers", "group_products")

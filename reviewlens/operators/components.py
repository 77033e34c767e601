"""Connected components of a graph given as an edge table.

Min-label propagation with pointer jumping: every node starts with its own
id as label; each round a node takes the smallest label among itself and its
neighbours, then the label of its label. Rounds repeat until no label
changes, so the result is exact; pointer jumping keeps the number of rounds
near the logarithm of the component diameter on typical graphs.

Both joins of a round are keyed by values that can be very hot (a product
with a large share of reviews, or the label of a giant component), so they
go through the salted per-key join. Each round's labels are checkpointed to
the cluster's checkpoint folder, which cuts the lineage and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.skew import hot_keys, salted_join, salted_rows, salted_values
from reviewlens.session import bucketed, checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id of the node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` and is
    treated as undirected. Node ids are strings compared by code point.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    links = (edges.select("src", "dst")
                  .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                  .where(F.col("src") != F.col("dst"))
                  .distinct()
                  .checkpoint())
    out_degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    hot_sources = hot_keys(out_degree, "src", "n").checkpoint()
    # Links stay where the labels of their sources arrive, so that a round shuffles labels only.
    dealt = bucketed(salted_rows(links, "src", ["dst"], hot_sources).repartition("src", "_salt"), "links", ["src", "_salt"])
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label"), F.lit(True).alias("changed")).checkpoint()

    while True:
        # Neighbours already know a label that has not changed since the last round.
        news = labels.where("changed").select(F.col("node").alias("src"), F.col("label").alias("src_label"))
        offered = dealt.join(salted_values(news, "src", hot_sources), ["src", "_salt"]).select(
            F.col("dst").alias("node"), F.col("src_label").alias("label"))
        spread = (labels.select("node", "label", F.col("label").alias("old")).unionByName(offered, allowMissingColumns=True)
                  .groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old")).checkpoint())
        # Labels shared by many nodes are hot keys of the pointer-jumping join.
        hot_labels = hot_keys(spread.groupBy("label").agg(F.count(F.lit(1)).alias("n")), "label", "n").checkpoint()
        jumped = salted_join(
            spread, spread.select(F.col("node").alias("label"), F.col("label").alias("label_of_label")),
            "label", ["node"], hot_labels)
        least = F.least("label", "label_of_label")
        labels = jumped.select("node", least.alias("label"), F.coalesce(least != F.col("old"), F.lit(True)).alias("changed")).checkpoint()
        if labels.where("changed").isEmpty():
            return labels.select("node", F.col("label").alias("component"))

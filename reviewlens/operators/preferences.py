"""Products ranked by how the same reviewers scored them against each other.

Two products that a reviewer scored differently are a comparison with a winner.
Strengths make all comparisons together most probable when a product of strength
s beats one of strength t with probability s / (s + t). One win and one loss
against an imaginary product of strength 1 keep them finite and comparable.

Each round moves every strength by a Newton step towards the one that fits its
product's wins, given all others, and combines the last few rounds (Anderson
acceleration); the steps alone would need many more rounds.
The driver sees only sums over all products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.pairs import self_pairs
from reviewlens.operators.skew import hot_keys, salted_rows, salted_values
from reviewlens.session import bucketed, stored

# Rounds whose steps are combined.
MEMORY = 10
# Largest relative change of a strength in the last round.
TOLERANCE = 1e-5
MAX_ROUNDS = 200
# Strengths are ranked in slices of their logarithm, which are then put in order.
SLICES_PER_UNIT = 1000


def comparisons(reviews: DataFrame, user: str = "user_id", product: str = "product_id", score: str = "score") -> DataFrame:
    """(winner, loser, n) from each reviewer's mean scores."""
    means = reviews.groupBy(user, product).agg(F.avg(score).alias("mean"))
    pairs = self_pairs(means, user, product, carry=("mean",)).where("mean_a <> mean_b")
    better = F.col("mean_a") > F.col("mean_b")
    return (pairs.groupBy(F.when(better, F.col("product_a")).otherwise(F.col("product_b")).alias("winner"),
                          F.when(better, F.col("product_b")).otherwise(F.col("product_a")).alias("loser"))
            .agg(F.count(F.lit(1)).alias("n")))


def combined(gram: np.ndarray) -> np.ndarray:
    """Weights that sum to one and make the combination of earlier steps as short as possible."""
    scale = np.trace(gram) * 1e-12
    weights = np.linalg.solve(gram + scale * np.eye(len(gram)), np.ones(len(gram)))
    return weights / weights.sum()


def strengths(meetings: DataFrame, records: DataFrame) -> DataFrame:
    """``records`` (product, wins, losses) with ``strength``; ``meetings`` has (product, other, n) in both directions."""
    met = meetings.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    hot = stored(hot_keys(met, "product", "n"), "hot-products")
    hot_others = hot.withColumnRenamed("product", "other")
    # Meetings wait where the strengths of ``other`` arrive, and know where to go on to.
    dealt = salted_rows(salted_rows(meetings, "product", ["other"], hot, salt="own_salt"), "other", ["product"], hot_others)
    dealt = bucketed(dealt.repartition("other", "_salt"), "dealt-meetings", ["other", "_salt"])

    # ``x`` is the logarithm of the strength. ``steps`` and ``images`` hold the latest rounds, unused places zeros.
    places = MEMORY + 1
    zeros = F.array_repeat(F.lit(0.0), places)
    state = bucketed(records.withColumn("x", F.log((F.col("wins") + 1) / (F.col("losses") + 1)))
                     .withColumn("steps", zeros).withColumn("images", zeros), "strengths", ["product"])
    for k in range(1, MAX_ROUNDS + 1):
        x = state.select("product", F.exp("x").alias("s"))
        sent = (dealt.join(salted_values(x.toDF("other", "t"), "other", hot_others), ["other", "_salt"])
                .select("product", F.col("own_salt").alias("_salt"), "n", "t"))
        both = sent.join(salted_values(x, "product", hot), ["product", "_salt"])
        won = F.col("s") / (F.col("s") + F.col("t"))
        expected = both.groupBy("product").agg(F.sum(F.col("n") * won).alias("_e"), F.sum(F.col("n") * won * (1 - won)).alias("_slope"))
        # What the imaginary product adds is a win and a loss, so two meetings.
        lone = F.exp("x") / (F.exp("x") + 1)
        step = (F.col("wins") + 1 - F.col("_e") - 2 * lone) / (F.col("_slope") + 2 * lone * (1 - lone))
        image = F.col("x") + F.greatest(F.lit(-1.0), F.least(F.lit(1.0), step))
        latest = lambda name, value: F.slice(F.concat(F.array(value), name), 1, places)
        moved = bucketed(state.join(expected, "product").withColumn("_g", image)
                         .withColumn("steps", latest("steps", F.col("_g") - F.col("x")))
                         .withColumn("images", latest("images", F.col("_g"))).drop("x", "_e", "_slope", "_g"), "strengths", ["product"])
        past = [F.col("steps")[i] for i in range(places)]
        largest, *sums = moved.agg(F.max(F.abs(past[0])), *[F.sum(a * b) for i, a in enumerate(past) for b in past[i:]]).first()
        if largest is None or largest < TOLERANCE:
            break
        gram = np.zeros((places, places))
        gram[np.triu_indices(places)] = sums
        gram = (gram + np.triu(gram, 1).T)[:k, :k]
        # One array constant, so that all rounds run the same generated code.
        weights = F.lit([*combined(gram).tolist(), *[0.0] * (places - len(gram))])
        state = moved.withColumn("x", F.aggregate(F.zip_with("images", weights, lambda g, w: g * w), F.lit(0.0), lambda a, b: a + b))
    return moved.select("product", "wins", "losses", F.exp(F.col("images")[0]).alias("strength"))


def ranked(rows: DataFrame, value: str) -> DataFrame:
    """Add ``rank``, 1 for the greatest positive ``value``, without sorting all rows in one task."""
    sliced = rows.withColumn("_slice", F.floor(F.log(value) * SLICES_PER_UNIT))
    above = Window.orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    # At most a few thousand slices, whatever the number of rows.
    before = (sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
              .select("_slice", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy("_slice").orderBy(F.desc(value)))
    return (sliced.withColumn("_inside", inside).join(before, "_slice")
            .withColumn("rank", (F.col("_before") + F.col("_inside")).cast("int")).drop("_slice", "_inside", "_before"))


def preference_ranking(reviews: DataFrame, user: str = "user_id", product: str = "product_id", score: str = "score") -> DataFrame:
    """product, wins, losses, strength, rank of every product with a comparison."""
    results = stored(comparisons(reviews, user, product, score), "comparisons")
    ways = results.select(F.col("winner").alias("product"), F.col("loser").alias("other"), "n", F.col("n").alias("won")).unionByName(
        results.select(F.col("loser").alias("product"), F.col("winner").alias("other"), "n", F.lit(0).cast("long").alias("won")))
    meetings = stored(ways.groupBy("product", "other").agg(F.sum("n").alias("n"), F.sum("won").alias("won")), "meetings")
    records = meetings.groupBy("product").agg(F.sum("won").alias("wins"), F.sum(F.col("n") - F.col("won")).alias("losses"))
    return ranked(strengths(meetings.drop("won"), records), "strength").select(
        F.col("product").alias(product), "wins", "losses", "strength", "rank")

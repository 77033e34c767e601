"""Common-reviewer counts of product pairs, kept right while reviews are corrected and withdrawn.

The state is a folder of updates. Each holds the reviews that it changed and the
signed changes of pair counts that follow, so a count is the sum of its changes.
Only reviewers with a changed product are looked at, and nothing is rewritten. An
update counts once its ``done`` marker is written; a stopped one is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.filters import filter_required_fields
from reviewlens.operators.skew import join_per_key
from reviewlens.plans.current import delivered_reviews, latest_deliveries
from reviewlens.plans.tables import epoch_lines
from reviewlens.session import fresh_work_dir
from reviewlens.sources import fs

REVIEW_SCHEMA = "review_id long, file_name string, line_id long, product_id string, user_id string"
CHANGE_SCHEMA = "product_a string, product_b string, change long"


def _read(spark: SparkSession, state: str, part: str, schema: str) -> DataFrame:
    """One part of all finished updates."""
    done = [marker.rsplit("/", 2)[0] for marker in fs.matching(spark, f"{state.rstrip('/')}/update-*/done/_SUCCESS")]
    return spark.read.schema(schema).parquet(*(f"{u}/{part}" for u in done)) if done else spark.createDataFrame([], schema)


def edge_changes(before: DataFrame, replaced: DataFrame, arrived: DataFrame) -> DataFrame:
    """(user_id, product_id, had, has) for all products of reviewers with changed reviews.

    ``had`` and ``has`` are 1 where the reviewer has a current review of the
    product before and after ``arrived`` reviews took the place of ``replaced`` ones.
    """
    moves = filter_required_fields(replaced.withColumn("n", F.lit(-1)).unionByName(arrived.withColumn("n", F.lit(1))))
    moves = moves.groupBy("user_id", "product_id").agg(F.sum("n").alias("n")).where("n <> 0")
    touched = moves.select("user_id").distinct()
    earlier = filter_required_fields(before).join(touched, "user_id", "left_semi").withColumn("old", F.lit(1))
    both = earlier.select("user_id", "product_id", "old", F.lit(0).alias("n")).unionByName(
        moves.select("user_id", "product_id", F.lit(0).alias("old"), "n"))
    return (both.groupBy("user_id", "product_id").agg(F.sum("old").alias("old"), F.sum("n").alias("n"))
            .select("user_id", "product_id", (F.col("old") > 0).cast("int").alias("had"),
                    (F.col("old") + F.col("n") > 0).cast("int").alias("has")))


def pair_changes(edges: DataFrame) -> DataFrame:
    """Signed changes of pair counts: each changed product of a reviewer meets all their others once."""
    changed = edges.where("had <> has").select("user_id", F.col("product_id").alias("moved"), F.col("had").alias("moved_had"),
                                               F.col("has").alias("moved_has"))
    met = join_per_key(edges, changed, "user_id", ["product_id"]).where(
        (F.col("moved") < F.col("product_id")) | ((F.col("moved") > F.col("product_id")) & (F.col("had") == F.col("has"))))
    change = F.col("has") * F.col("moved_has") - F.col("had") * F.col("moved_had")
    return (met.groupBy(F.least("moved", "product_id").alias("product_a"), F.greatest("moved", "product_id").alias("product_b"))
            .agg(F.sum(change).alias("change")).where("change <> 0"))


def update_pair_counts(spark: SparkSession, state: str, new_lines: DataFrame) -> None:
    """Bring the counts in ``state`` up to date with newly arrived export lines.

    The latest delivery of a review number replaces earlier ones; one without a
    product or reviewer withdraws the review. Files may arrive in any order, and
    again. One update runs at a time.
    """
    columns = ["review_id", "file_name", "line_id", "product_id", "user_id"]
    known = latest_deliveries(_read(spark, state, "reviews", REVIEW_SCHEMA))
    arrived = latest_deliveries(delivered_reviews(new_lines).select(*columns))
    old = known.select("review_id", F.struct(*columns).alias("old"))
    newer = F.col("old").isNull() | (F.struct("file_name", "line_id") > F.struct("old.file_name", "old.line_id"))
    update = f"{state.rstrip('/')}/update-{len(fs.matching(spark, f'{state}/update-*')):08d}"
    arrived.join(old, "review_id", "left").where(newer).write.parquet(f"{update}/reviews")
    changes = spark.read.parquet(f"{update}/reviews")
    edges = edge_changes(known, changes.where("old IS NOT NULL").select("old.*"), changes.drop("old"))
    pair_changes(edges).write.parquet(f"{update}/pairs")
    spark.range(0).write.parquet(f"{update}/done")


def read_pair_counts(spark: SparkSession, state: str) -> DataFrame:
    """product_a, product_b, common_users of every pair with a common reviewer now."""
    changes = _read(spark, state, "pairs", CHANGE_SCHEMA)
    return changes.groupBy("product_a", "product_b").agg(F.sum("change").alias("common_users")).where("common_users > 0")


def current_product_pair_common_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts over current reviews: all export files but the newest first, then that one as an update."""
    state, lines = fresh_work_dir(spark, "pair-counts"), epoch_lines(spark, tables_dir)
    newest = lines.agg(F.max("file_name")).first()[0]
    for part in (lines.where(F.col("file_name") != newest), lines.where(F.col("file_name") == newest)):
        update_pair_counts(spark, state, part)
    return read_pair_counts(spark, state)

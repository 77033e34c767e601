"""Further questions to the reviews: helpful votes, reviewer activity, telling words, similar products, late lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.dates import SECONDS_PER_DAY, epoch_year, in_int32_range, iso_year_strict
from reviewlens.functions.numbers import parse_int32
from reviewlens.functions.text import summary_words
from reviewlens.operators.filters import filter_required_fields
from reviewlens.operators.pairs import distinct_edges, self_pairs
from reviewlens.plans.tables import epoch_lines, iso_lines, review_rows
from reviewlens.sources.lines import split_fields, well_formed


def _filled(name: str) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != "")


def helpfulness_share(reviews: DataFrame) -> DataFrame:
    """Share of helpful votes among all votes, per product and UTC year.

    Reviews without votes and with impossible vote counts are left out. Votes
    are summed before they are divided, so a review with more votes weighs more.
    """
    helpful, votes = F.col("helpfulness_numerator"), F.col("helpfulness_denominator")
    kept = reviews.where(_filled("product_id") & in_int32_range("review_time") & (votes > 0) & helpful.between(0, votes))
    sums = (kept.groupBy("product_id", epoch_year("review_time").cast("int").alias("year"))
            .agg(F.sum(helpful).alias("helpful_votes"), F.sum(votes).alias("votes")))
    return sums.withColumn("helpful_share", F.col("helpful_votes") / F.col("votes"))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Distinct reviews and distinct products per reviewer and UTC year.

    Repeats are dropped and partly counted per product first, so a power
    reviewer's year is spread over several tasks until the last small step.
    """
    kept = (reviews.where(_filled("user_id") & in_int32_range("review_time"))
            .select("user_id", epoch_year("review_time").cast("int").alias("year"), "review_id",
                    F.when(F.col("product_id") != "", F.col("product_id")).alias("product_id")))
    ids = kept.select("user_id", "year", "review_id", F.lit(None).cast("string").alias("product_id"))
    products = kept.where("product_id IS NOT NULL").select("user_id", "year", F.lit(None).cast("long").alias("review_id"),
                                                           "product_id")
    return (ids.unionByName(products).distinct().groupBy("user_id", "year")
            .agg(F.count("review_id").alias("reviews"), F.count("product_id").alias("products")))


def word_scores(reviews: DataFrame) -> DataFrame:
    """Number of reviews and mean score of every summary word; a word counts once per review."""
    kept = reviews.where(F.col("summary").isNotNull() & (F.col("score") >= 0))
    words = kept.select(F.explode(F.array_distinct(summary_words("summary"))).alias("word"), "score")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_score"))


def most_similar_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """For every product, the k products whose reviewers overlap most with its own (Jaccard similarity).

    The pairs are shuffled once, to be counted. A popular product's reviewers are
    split by adaptive execution where its size is looked up, and only the k best
    rows of each task go on to the last ranking.
    """
    edges = distinct_edges(filter_required_fields(reviews))
    reach = edges.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # Edges are far fewer than pairs, so they carry the sizes that the pairs need.
    pairs = self_pairs(edges.join(reach, "product_id"), carry=("n",))
    shared = (pairs.groupBy("product_a", "product_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("common_users"))
              .withColumn("similarity", F.col("common_users") / (F.col("n_a") + F.col("n_b") - F.col("common_users"))))
    ways = [shared.select(F.col(a).alias("product_id"), F.col(b).alias("similar_product_id"), "common_users", "similarity")
            for a, b in (("product_a", "product_b"), ("product_b", "product_a"))]
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("common_users"), "similar_product_id")
    return (ways[0].unionByName(ways[1]).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("product_id", F.col("rank").cast("int"), "similar_product_id", "common_users", "similarity"))


def late_lines(lines: DataFrame, feed: str, more_than_months: int = 12) -> DataFrame:
    """Lines whose file's month lies more than so many months after their review's month.

    The file's month is in its path (``incoming/yyyy/MM/``). Lines without
    exactly ten fields, or without a readable month on either side, are left out.
    """
    fields = well_formed(split_fields(lines, keep=("line_id", "file_name", "value")))
    if feed == "epoch":
        day = F.date_from_unix_date(F.floor(parse_int32("time").cast("long") / SECONDS_PER_DAY).cast("int"))
        reviewed = F.year(day) * 12 + F.month(day)
    else:
        digits = F.get(F.split("time", "-", -1), 1)
        month = F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("int"))
        reviewed = F.when(month.between(1, 12), iso_year_strict("time").cast("long") * 12 + month)
    folder = [F.regexp_extract("file_name", r"\Aincoming/([0-9]{4})/([0-9]{2})/", k).try_cast("int") for k in (1, 2)]
    return (fields.select(F.lit(feed).alias("feed"), "line_id", "file_name", "value",
                          (folder[0] * 12 + folder[1] - reviewed).alias("delay_months"))
            .where(F.col("delay_months") > more_than_months)
            .withColumn("delay_months", F.col("delay_months").cast("int")))


def helpfulness_share_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return helpfulness_share(review_rows(spark, tables_dir))


def reviewer_activity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_activity(review_rows(spark, tables_dir))


def summary_words_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_scores(review_rows(spark, tables_dir))


def similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_similar_products(review_rows(spark, tables_dir))


def late_arrival_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (late_lines(epoch_lines(spark, tables_dir), "epoch")
            .unionByName(late_lines(iso_lines(spark, tables_dir), "iso")))

"""What changes over time, and what sets products apart: word bursts, score shifts, distinctive words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.dates import SECONDS_PER_DAY, in_int32_range, seconds_in_years
from reviewlens.functions.text import summary_words
from reviewlens.operators.bursts import word_bursts
from reviewlens.operators.filters import filter_required_fields, filter_valid_score
from reviewlens.operators.shifts import score_shifts
from reviewlens.operators.words import distinctive_words
from reviewlens.plans.tables import review_rows


def utc_day(seconds: str) -> Column:
    """Days since 1970 of a 32-bit Unix-seconds column."""
    return F.floor(F.col(seconds) / SECONDS_PER_DAY).cast("int")


def summary_bursts(reviews: DataFrame, min_year: int = 1999) -> DataFrame:
    """Bursts of summary words by UTC month: word, first_month, last_month ('yyyy-MM'), reviews."""
    t = F.col("review_time")
    dated = reviews.where((F.col("summary") != "") & in_int32_range(t) & seconds_in_years(t, min_year, None))
    day = F.date_from_unix_date(utc_day("review_time"))
    bursts = word_bursts(dated.select((F.year(day) * 12 + F.month(day) - 1).alias("month"),
                                      F.array_distinct(summary_words("summary")).alias("words")))
    named = [F.format_string("%04d-%02d", F.floor(F.col(c) / 12), F.col(c) % 12 + 1).alias(c) for c in ("first_month", "last_month")]
    return bursts.select("word", *named, "reviews")


def summary_word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a summary word was used far more often than usual."""
    return summary_bursts(review_rows(spark, tables_dir))


def product_score_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days at which a product's scores lastingly rose or fell."""
    rows = filter_valid_score(filter_required_fields(review_rows(spark, tables_dir), ["product_id"]))
    return score_shifts(rows.where(in_int32_range(F.col("review_time"))).select(
        "product_id", utc_day("review_time").alias("day"), "score"), "product_id")


def distinctive_words_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words most typical of each product's review texts compared with all others."""
    rows = filter_required_fields(review_rows(spark, tables_dir), ["product_id"]).where("text IS NOT NULL")
    text = F.replace("text", F.lit("<br />"), F.lit(" "))
    return distinctive_words(rows.select("product_id", F.explode(summary_words(text)).alias("word")))

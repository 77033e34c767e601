"""Jobs over the typed review rows.

The same questions as the line jobs, asked of already typed records, plus
the row-level building blocks (filters, tokens, pairs, baskets) as queries of
their own. NULLs are treated as missing values: a row missing a column that a
job needs does not count for that job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.dates import epoch_year
from reviewlens.operators import filters, pairs, scores, words
from reviewlens.plans.epoch import pair_common_users, top_summary_words, yearly_mean_scores
from reviewlens.plans.tables import review_rows


def _present(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# Filters ----------------------------------------------------------------------


def filter_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_required_fields(review_rows(spark, tables_dir))


def filter_nonblank_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_nonblank_summary(review_rows(spark, tables_dir))


def filter_min_year(spark: SparkSession, tables_dir: str, min_year: int = 1999) -> DataFrame:
    return filters.filter_min_year(review_rows(spark, tables_dir), min_year)


def filter_year_range(spark: SparkSession, tables_dir: str, first_year: int = 2003,
                      last_year: int = 2012) -> DataFrame:
    return filters.filter_year_range(review_rows(spark, tables_dir), first_year, last_year)


def filter_valid_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_valid_score(review_rows(spark, tables_dir))


# Words ------------------------------------------------------------------------


def summary_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.summary_tokens(review_rows(spark, tables_dir), keep=("review_id",))


def summary_leading_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = filters.filter_nonblank_summary(review_rows(spark, tables_dir))
    return words.leading_words(kept, keep=("review_id",))


def top_words_per_year_rows(spark: SparkSession, tables_dir: str, k: int = 10,
                            min_year: int = 1999) -> DataFrame:
    return top_summary_words(review_rows(spark, tables_dir), k, min_year)


# Scores -----------------------------------------------------------------------


def product_yearly_avg_score_rows(spark: SparkSession, tables_dir: str, first_year: int = 2003,
                                  last_year: int = 2012) -> DataFrame:
    return yearly_mean_scores(review_rows(spark, tables_dir), first_year, last_year)


def product_score_history_rows(spark: SparkSession, tables_dir: str, first_year: int = 2003,
                               last_year: int = 2012) -> DataFrame:
    return scores.nest_history(yearly_mean_scores(review_rows(spark, tables_dir), first_year, last_year))


def product_years_with_valid_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = review_rows(spark, tables_dir)
    kept = rows.where(_present("product_id", "review_time") & (F.col("product_id") != ""))
    dated = kept.select("product_id", epoch_year("review_time").alias("year"), "score")
    return scores.groups_with_valid_score(dated, ["product_id", "year"]).select(
        "product_id", F.col("year").cast("int"))


def product_avg_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = filters.filter_valid_score(filters.filter_required_fields(review_rows(spark, tables_dir),
                                                                     ["product_id"]))
    return scores.mean_score_by(rows, ["product_id"])


# Pairs ------------------------------------------------------------------------


def _pair_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_required_fields(review_rows(spark, tables_dir))


def product_pair_common_users_rows(spark: SparkSession, tables_dir: str, min_users: int = 1) -> DataFrame:
    return pair_common_users(review_rows(spark, tables_dir), min_users)


def user_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.user_product_pairs(_pair_rows(spark, tables_dir))


def pair_user_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.pair_row_counts(_pair_rows(spark, tables_dir))


def user_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.user_baskets(_pair_rows(spark, tables_dir))


def _id_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with non-NULL reviewer and product; empty strings are valid ids here."""
    return review_rows(spark, tables_dir).where(_present("user_id", "product_id"))


def multi_product_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.multi_product_users(_id_rows(spark, tables_dir))


def first_pair_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.first_pair_per_user(_id_rows(spark, tables_dir))


def first_pair_user_counts_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.first_pair_user_counts(_id_rows(spark, tables_dir))

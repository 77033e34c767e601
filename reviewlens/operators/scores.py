"""Score aggregates: means per key and the nested per-product history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_score_by(df: DataFrame, keys: list[str], score: str = "score") -> DataFrame:
    """Unrounded mean score per key; every row weighs once.

    Partial aggregation keeps a (sum, count) per key and map task, so the
    hottest product costs one small record per task in the shuffle.
    """
    return df.groupBy(*keys).agg(F.avg(F.col(score)).alias("avg_score"))


def groups_with_valid_score(df: DataFrame, keys: list[str], score: str = "score") -> DataFrame:
    """Groups holding at least one non-NULL score of 0 or more, once each."""
    return (df.groupBy(*keys)
              .agg(F.bool_or(F.coalesce(F.col(score) >= 0, F.lit(False))).alias("_ok"))
              .where("_ok")
              .select(*keys))


def nest_history(flat: DataFrame, key: str = "product_id") -> DataFrame:
    """One row per key with its (year, avg_score) entries, newest year first.

    A product has at most one entry per year, so the nested list is bounded
    by the number of years.
    """
    return (flat.groupBy(key)
                .agg(F.sort_array(F.collect_list(F.struct("year", "avg_score")), asc=False)
                     .alias("history")))

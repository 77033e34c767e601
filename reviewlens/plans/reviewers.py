"""What reviewers' behaviour tells: their preferences, groups that act together, and doubled accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import cores, names, preferences
from reviewlens.operators.filters import filter_required_fields, filter_valid_score
from reviewlens.plans.tables import review_rows


def product_preference_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by how the same reviewers scored them against each other."""
    return preferences.preference_ranking(filter_valid_score(filter_required_fields(review_rows(spark, tables_dir))))


def reviewer_core_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of reviewers who review the same products, such as rings of paid reviewers."""
    return cores.reviewer_core_groups(filter_required_fields(review_rows(spark, tables_dir)))


def same_person_reviewer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts whose names are probably spellings of one name."""
    return names.same_person_accounts(review_rows(spark, tables_dir))

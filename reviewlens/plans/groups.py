"""Products that belong together, by the reviewers they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import itemsets, similarity
from reviewlens.operators.filters import filter_required_fields
from reviewlens.plans.tables import review_rows


def products_with_similar_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share at least a tenth of their reviewers."""
    return similarity.products_sharing_reviewers(filter_required_fields(review_rows(spark, tables_dir)))


def frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more products that many reviewers have in common."""
    return itemsets.frequent_product_sets(filter_required_fields(review_rows(spark, tables_dir)))

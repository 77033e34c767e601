"""Locations of the review tables inside a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources.lines import read_line_table

EPOCH_LINES = "review_text_epoch"
ISO_LINES = "review_text_iso"
REVIEW_ROWS = "review_rows"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def epoch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the epoch-dialect export (Unix-seconds times)."""
    return read_line_table(spark, table_path(tables_dir, EPOCH_LINES))


def iso_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the ISO-dialect export (``yyyy-MM-dd`` dates)."""
    return read_line_table(spark, table_path(tables_dir, ISO_LINES))


def review_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review records."""
    return spark.read.parquet(table_path(tables_dir, REVIEW_ROWS))

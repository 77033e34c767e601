"""Jobs over the ISO-dialect export lines.

These are the second formulation of the project's questions: leading summary
words ranked as ``count-word`` labels, each product's score history nested
newest-first, and the count of reviewers per first product pair. Short lines
and bad numbers are dropped, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.dates import iso_year_strict, iso_year_text
from reviewlens.functions.numbers import parse_int32, parse_int64
from reviewlens.functions.text import leading_word, strip_control, summary_has_content
from reviewlens.operators.filters import filter_header_rows
from reviewlens.operators.pairs import first_pair_user_counts as count_first_pairs
from reviewlens.operators.scores import mean_score_by, nest_history
from reviewlens.operators.words import top_k_by_label
from reviewlens.plans.tables import ISO_LINES, iso_lines, table_path
from reviewlens.session import fresh_work_dir
from reviewlens.sources.ingest import ISO, ingest, read_ingested
from reviewlens.sources.lines import at_least_fields, split_fields, well_formed

# DataFrame-level steps ------------------------------------------------------


def leading_word_counts_from_lines(lines: DataFrame) -> DataFrame:
    """Kept lines per (year text, leading word)."""
    fields = well_formed(split_fields(lines))
    t = strip_control("time")
    kept = fields.where((t != "") & (t != "Time") & summary_has_content("summary"))
    words = kept.select(iso_year_text("time").alias("year"), leading_word("summary").alias("word"))
    return words.groupBy("year", "word").agg(F.count(F.lit(1)).alias("word_count"))


def leading_words_from_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per year string, the k greatest count-word labels in descending string order."""
    return top_k_by_label(leading_word_counts_from_lines(lines), k)


def iso_year_scores(lines: DataFrame, first_year: int = 2003, last_year: int = 2012) -> DataFrame:
    """(product_id, year, score) of lines with a strict year in range and a usable score."""
    fields = at_least_fields(split_fields(lines), 8)
    dated = fields.select("product_id", iso_year_strict("time").alias("year"),
                          parse_int32("score", strip=True).alias("score"))
    return dated.where((F.col("product_id") != "") & F.col("year").between(first_year, last_year)
                       & F.col("score").isNotNull() & (F.col("score") >= 0))


def yearly_means_from_lines(lines: DataFrame, first_year: int = 2003, last_year: int = 2012) -> DataFrame:
    return mean_score_by(iso_year_scores(lines, first_year, last_year), ["product_id", "year"])


def score_history_from_lines(lines: DataFrame, first_year: int = 2003, last_year: int = 2012) -> DataFrame:
    return nest_history(yearly_means_from_lines(lines, first_year, last_year))


def first_pair_counts_from_lines(lines: DataFrame) -> DataFrame:
    """First-pair reviewer counts from lines of at least three fields; Id orders a user's lines."""
    fields = at_least_fields(split_fields(lines), 3)
    rows = fields.select(parse_int64("id").alias("review_id"), "user_id", "product_id")
    return count_first_pairs(rows)


# Jobs over a tables folder ---------------------------------------------------


def filter_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO lines without the header-like ones (no date, or the literal 'Time')."""
    fields = split_fields(iso_lines(spark, tables_dir), keep=("line_id", "file_name", "value"))
    return filter_header_rows(fields).select("line_id", "file_name", "value")


def review_iso_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient and strict year of every ISO line with at least eight fields."""
    fields = at_least_fields(split_fields(iso_lines(spark, tables_dir)), 8)
    return fields.select("line_id", iso_year_text("time").alias("year_text"), iso_year_strict("time").alias("year"))


def ingest_iso_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ISO ingest job into a fresh folder and return its typed rows."""
    out = fresh_work_dir(spark, "iso-ingest")
    ingest(spark, table_path(tables_dir, ISO_LINES), out, ISO)
    return read_ingested(spark, out)


def leading_word_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leading_word_counts_from_lines(iso_lines(spark, tables_dir))


def leading_words_per_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return leading_words_from_lines(iso_lines(spark, tables_dir), k)


def product_year_avg_score_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_means_from_lines(iso_lines(spark, tables_dir)).select(
        "product_id", F.col("year").cast("int"), "avg_score")


def product_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_history_from_lines(iso_lines(spark, tables_dir))


def first_pair_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_pair_counts_from_lines(iso_lines(spark, tables_dir))

"""The six written reports: line formats, writers and their read-back.

The three epoch reports are folders of sorted ``key<TAB>value`` lines; the
three ISO reports are single files of ``(key,value)`` lines. Means are
written as the shortest decimal that reads back as the same double, which is
what Spark's double-to-string cast produces (``4.0``, ``4.333333333333333``,
``1.0E7``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans import epoch, iso
from reviewlens.plans.tables import iso_lines
from reviewlens.session import fresh_work_dir
from reviewlens.sources.reports import read_lines_in_order, write_sorted_text


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def top_words_line() -> Column:
    return F.concat(_text("year"), F.lit("\t"), F.col("word"), F.lit(" "), _text("word_count"))


def avg_score_line() -> Column:
    return F.concat(F.col("product_id"), F.lit("\t"), _text("year"), F.lit(" "), _text("avg_score"))


def pair_line() -> Column:
    return F.concat(F.col("product_a"), F.lit(" "), F.col("product_b"), F.lit("\t"), _text("common_users"))


def leading_words_line() -> Column:
    return F.concat(F.lit("("), F.col("year"), F.lit(",["), F.array_join("entries", ", "), F.lit("])"))


def score_history_line() -> Column:
    entries = F.transform("history", lambda e: F.concat(e["year"].cast("string"), F.lit("-"),
                                                        e["avg_score"].cast("string")))
    return F.concat(F.lit("("), F.col("product_id"), F.lit(",["), F.array_join(entries, ", "), F.lit("])"))


def first_pair_line() -> Column:
    return F.concat(F.lit("("), F.col("product_a"), F.lit("-"), F.col("product_b"), F.lit(","),
                    _text("users"), F.lit(")"))


def write_top_words_report(report: DataFrame, path: str) -> str:
    return write_sorted_text(report, path, top_words_line(), ["year", "rank"])


def write_avg_score_report(report: DataFrame, path: str) -> str:
    return write_sorted_text(report, path, avg_score_line(), ["product_id", "year"])


def write_pair_report(report: DataFrame, path: str) -> str:
    return write_sorted_text(report, path, pair_line(), ["product_a", "product_b"])


def write_leading_words_report(report: DataFrame, path: str) -> str:
    return write_sorted_text(report, path, leading_words_line(), ["year"], single_file=True)


def write_score_history_report(report: DataFrame, path: str) -> str:
    return write_sorted_text(report, path, score_history_line(), ["product_id"], single_file=True)


def write_first_pair_report(report: DataFrame, path: str) -> str:
    return write_sorted_text(report, path, first_pair_line(), ["product_a", "product_b"], single_file=True)


def _written(spark: SparkSession, writer, report: DataFrame, purpose: str) -> DataFrame:
    path = writer(report, fresh_work_dir(spark, purpose))
    return read_lines_in_order(spark, path)


def top_words_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = epoch.top_summary_words(epoch.epoch_reviews(spark, tables_dir))
    return _written(spark, write_top_words_report, report, "top-words-report")


def avg_score_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = epoch.yearly_mean_scores(epoch.epoch_reviews(spark, tables_dir))
    return _written(spark, write_avg_score_report, report, "avg-score-report")


def pair_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = epoch.pair_common_users(epoch.epoch_reviews(spark, tables_dir))
    return _written(spark, write_pair_report, report, "pair-report")


def leading_words_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = iso.leading_words_from_lines(iso_lines(spark, tables_dir))
    return _written(spark, write_leading_words_report, report, "leading-words-report")


def score_history_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = iso.score_history_from_lines(iso_lines(spark, tables_dir))
    return _written(spark, write_score_history_report, report, "score-history-report")


def first_pair_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = iso.first_pair_counts_from_lines(iso_lines(spark, tables_dir))
    return _written(spark, write_first_pair_report, report, "first-pair-report")


# Report jobs from an input line table to an output folder, for the command line.
REPORT_JOBS = {
    "top_words_per_year": (lambda lines: epoch.top_summary_words(epoch.parse_lines(lines, epoch.EPOCH)),
                           write_top_words_report),
    "product_yearly_avg_score": (lambda lines: epoch.yearly_mean_scores(epoch.parse_lines(lines, epoch.EPOCH)),
                                 write_avg_score_report),
    "product_pair_common_users": (lambda lines: epoch.pair_common_users(epoch.parse_lines(lines, epoch.EPOCH)),
                                  write_pair_report),
    "leading_words_per_year": (iso.leading_words_from_lines, write_leading_words_report),
    "product_score_history": (iso.score_history_from_lines, write_score_history_report),
    "first_pair_user_counts": (iso.first_pair_counts_from_lines, write_first_pair_report),
}


def run_report(spark: SparkSession, report: str, lines: DataFrame, output_path: str) -> str:
    """Compute ``report`` from a line table and write it to ``output_path``."""
    compute, write = REPORT_JOBS[report]
    return write(compute(lines), output_path)

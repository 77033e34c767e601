"""Jobs over the epoch-dialect export lines.

The three report questions of the project, asked of the raw line feed:
the top summary words per year, the mean score per product and year, and the
number of reviewers each product pair shares. Every job starts from the same
split (``sources.lines``) and keeps only ten-field lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.dates import epoch_year, in_int32_range, seconds_in_years
from reviewlens.functions.numbers import parse_int32
from reviewlens.operators.filters import filter_required_fields, project_review_fields
from reviewlens.operators.pairs import common_users_per_pair, user_product_pairs
from reviewlens.operators.scores import mean_score_by
from reviewlens.operators.words import top_k_by_count, word_counts_by_year as count_words, words_by_year
from reviewlens.plans.tables import EPOCH_LINES, epoch_lines, table_path
from reviewlens.session import fresh_work_dir
from reviewlens.sources import fs
from reviewlens.sources.ingest import EPOCH, ingest, parse_lines, quarantine_lines, read_ingested
from reviewlens.sources.lines import split_fields, well_formed
from reviewlens.sources.quoted import ingest_quoted, read_quoted
from reviewlens.sources.reports import read_pair_users, write_pair_users, write_sorted_text

# DataFrame-level steps, shared with the typed-row jobs ------------------------


def dated_summaries(reviews: DataFrame, min_year: int = 1999, tz: str = "UTC") -> DataFrame:
    """(year, summary) of reviews with a non-empty summary and a 32-bit time from ``min_year`` on."""
    t = F.col("review_time")
    fields = project_review_fields(reviews, "words")
    kept = fields.where(F.col("summary").isNotNull() & (F.col("summary") != "")
                        & in_int32_range(t) & seconds_in_years(t, min_year, None, tz))
    return kept.select(epoch_year(t, tz).alias("year"), "summary")


def summary_word_counts(reviews: DataFrame, min_year: int = 1999, tz: str = "UTC") -> DataFrame:
    """Occurrences of each lower-cased summary word per year."""
    return count_words(words_by_year(dated_summaries(reviews, min_year, tz)))


def top_summary_words(reviews: DataFrame, k: int = 10, min_year: int = 1999, tz: str = "UTC") -> DataFrame:
    """The k most frequent summary words of each year, ranked 1..k."""
    ranked = top_k_by_count(summary_word_counts(reviews, min_year, tz), k)
    return ranked.select(F.col("year").cast("int"), "word", "word_count", "rank")


def yearly_mean_scores(reviews: DataFrame, first_year: int = 2003, last_year: int = 2012,
                       tz: str = "UTC") -> DataFrame:
    """Mean score per product and year for usable scores in the year range."""
    t = F.col("review_time")
    fields = project_review_fields(reviews, "scores")
    kept = fields.where(F.col("product_id").isNotNull() & (F.col("product_id") != "")
                        & F.col("score").isNotNull() & (F.col("score") >= 0)
                        & in_int32_range(t) & seconds_in_years(t, first_year, last_year, tz))
    dated = kept.select("product_id", epoch_year(t, tz).alias("year"), "score")
    return mean_score_by(dated, ["product_id", "year"]).select(
        "product_id", F.col("year").cast("int"), "avg_score")


def pair_common_users(reviews: DataFrame, min_users: int = 1) -> DataFrame:
    """Distinct shared reviewers per product pair (product_a < product_b)."""
    return common_users_per_pair(filter_required_fields(project_review_fields(reviews, "pairs")), min_users)


def stageable_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews whose ids can be written into staged 'a b<TAB>user' text."""
    no_blank = ~F.col("product_id").rlike("[ \t]") & ~F.col("user_id").rlike("[ \t]")
    return filter_required_fields(reviews).where(no_blank)


# Jobs over a tables folder ---------------------------------------------------


def epoch_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(epoch_lines(spark, tables_dir), EPOCH)


def split_review_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every epoch line split into its field count and ten raw string fields."""
    return split_fields(epoch_lines(spark, tables_dir))


def malformed_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of lines without exactly ten fields, written as a table and read back."""
    path = fresh_work_dir(spark, "quarantine")
    quarantine_lines(epoch_lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def ingest_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the epoch ingest job into a fresh folder and return its typed rows."""
    out = fresh_work_dir(spark, "ingest")
    ingest(spark, table_path(tables_dir, EPOCH_LINES), out, EPOCH)
    return read_ingested(spark, out)


def ingest_quoted_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the epoch export as quoted CSV into a fresh folder and return its typed rows."""
    out = fresh_work_dir(spark, "quoted-ingest")
    ingest_quoted(epoch_lines(spark, tables_dir), out)
    return read_quoted(spark, out)


def review_epoch_years(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Calendar year in ``tz`` of each ten-field line's Unix-seconds time."""
    fields = well_formed(split_fields(epoch_lines(spark, tables_dir)))
    return fields.select("line_id", epoch_year(parse_int32("time"), tz).cast("int").alias("year"))


def top_words_per_year(spark: SparkSession, tables_dir: str, k: int = 10, min_year: int = 1999,
                       tz: str = "UTC") -> DataFrame:
    """The ten most frequent lower-cased summary words of each year from 1999 on."""
    return top_summary_words(epoch_reviews(spark, tables_dir), k, min_year, tz)


def top_words_per_year_rome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top summary words with years taken as local time in Europe/Rome."""
    return top_words_per_year(spark, tables_dir, tz="Europe/Rome")


def word_counts_by_year(spark: SparkSession, tables_dir: str, min_year: int = 1999) -> DataFrame:
    """Occurrences of every summary word per year from ``min_year`` on."""
    counts = summary_word_counts(epoch_reviews(spark, tables_dir), min_year)
    return counts.select(F.col("year").cast("int"), "word", "word_count")


def product_yearly_avg_score(spark: SparkSession, tables_dir: str, first_year: int = 2003,
                             last_year: int = 2012) -> DataFrame:
    """Mean score of every product in every year of the range."""
    return yearly_mean_scores(epoch_reviews(spark, tables_dir), first_year, last_year)


def product_pair_common_users(spark: SparkSession, tables_dir: str, min_users: int = 1) -> DataFrame:
    """Number of distinct reviewers every product pair shares."""
    return pair_common_users(epoch_reviews(spark, tables_dir), min_users)


def product_pairs_min_common_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs sharing at least two distinct reviewers."""
    return product_pair_common_users(spark, tables_dir, min_users=2)


def stage_pair_users_to(reviews: DataFrame, staging_dir: str) -> DataFrame:
    """Write the pair-user bag of stageable reviews as text and read it back."""
    spark = reviews.sparkSession
    write_pair_users(user_product_pairs(stageable_reviews(reviews)), staging_dir)
    return read_pair_users(spark, staging_dir)


def stage_pair_users(spark: SparkSession, tables_dir: str, staging_dir: str | None = None) -> DataFrame:
    """The pair-user table of the pair report, staged as text in a fresh folder."""
    staging_dir = staging_dir or fresh_work_dir(spark, "pair-users")
    return stage_pair_users_to(epoch_reviews(spark, tables_dir), staging_dir)


def input_fingerprint(reviews: DataFrame) -> str:
    """A short name for the pairs that these reviews give; equal for equal (product, reviewer) rows in any order."""
    row = F.xxhash64("product_id", "user_id")
    n, total = reviews.agg(F.count(F.lit(1)), F.coalesce(F.sum(row.cast("decimal(38,0)")), F.lit(0))).first()
    return f"{n}-{int(total) % (1 << 64):016x}"


def read_pair_report(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a written pair report ('a b<TAB>common users' lines)."""
    raw = spark.read.option("lineSep", "\n").text(path)
    pair = F.substring_index("value", "\t", 1)
    return raw.select(F.substring_index(pair, " ", 1).alias("product_a"), F.substring_index(pair, " ", -1).alias("product_b"),
                      F.substring_index("value", "\t", -1).cast("bigint").alias("common_users"))


def run_staged_pair_report(spark: SparkSession, reviews: DataFrame, staging_dir: str, output_dir: str,
                           min_users: int = 1) -> DataFrame:
    """The pair report as two chained jobs that can be rerun after any stop.

    Stage one writes the pair-user bag into an attempt folder under
    ``staging_dir``, named for its input; a rerun on the same input uses a
    finished attempt, and unfinished ones are ignored. Stage two counts distinct
    users per pair from the staged text only and writes the sorted report into an
    attempt folder of its own under ``output_dir``. Spark marks a folder as
    finished once all its files are there, so readers never see half a report, on
    object stores neither. Returns the finished report. Raises FileExistsError
    when ``output_dir`` holds anything but the report of this input. Nothing is
    moved or deleted.
    """
    kept = stageable_reviews(reviews)
    name = input_fingerprint(kept)
    root, report = staging_dir.rstrip("/"), f"report-{name}-{min_users}-"
    held = [path.rsplit("/", 1)[1] for path in fs.list_children(spark, output_dir)]
    if fs.exists(spark, output_dir) and not (held and all(child.startswith(report) for child in held)):
        raise FileExistsError(f"{output_dir} exists and is not the report of this input")

    def finished(attempts: str) -> str | None:
        markers = fs.matching(spark, f"{attempts}*/_SUCCESS")
        return markers[0].rsplit("/", 1)[0] if markers else None

    delivered = finished(f"{output_dir.rstrip('/')}/{report}")
    if delivered:
        return read_pair_report(spark, delivered)
    staged = finished(f"{root}/attempt-{name}-")
    if not staged:
        staged = f"{root}/attempt-{name}-{uuid.uuid4().hex}"
        write_pair_users(user_product_pairs(kept), staged)

    counts = (read_pair_users(spark, staged)
              .groupBy("product_a", "product_b")
              .agg(F.count_distinct("user_id").alias("common_users"))
              .where(F.col("common_users") >= min_users))
    delivered = f"{output_dir.rstrip('/')}/{report}{uuid.uuid4().hex}"
    line = F.format_string("%s %s\t%d", "product_a", "product_b", "common_users")
    write_sorted_text(counts, delivered, line, ["product_a", "product_b"])
    return read_pair_report(spark, delivered)


def product_pair_common_users_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged two-job pair report, run in fresh folders."""
    work = fresh_work_dir(spark, "staged-pairs")
    return run_staged_pair_report(spark, epoch_reviews(spark, tables_dir), f"{work}/staging", f"{work}/report")

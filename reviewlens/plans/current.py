"""One up-to-date row per review.

A review can be delivered again in a later export file. The table of current
reviews holds the latest delivery of every review number. New files are merged
into the latest finished version of the table, and the result is written as the
next version, so a stopped run leaves the current one as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans.tables import epoch_lines
from reviewlens.session import fresh_work_dir
from reviewlens.sources import fs
from reviewlens.sources.ingest import parse_epoch_fields
from reviewlens.sources.lines import split_fields


def delivered_reviews(lines: DataFrame) -> DataFrame:
    """Typed reviews with the file and line that delivered them; lines without a review number are left out."""
    # The file name rides along as part of the line's identity while the fields are parsed.
    tagged = lines.select(F.struct("file_name", "line_id").alias("line_id"), "value")
    parsed = parse_epoch_fields(split_fields(tagged)).where("review_id IS NOT NULL")
    others = [c for c in parsed.columns if c not in ("line_id", "review_id")]
    return parsed.select("review_id", F.col("line_id")["file_name"].alias("file_name"),
                         F.col("line_id")["line_id"].alias("line_id"), *others)


def latest_deliveries(reviews: DataFrame) -> DataFrame:
    """All values of each review's latest delivery: greatest file name, then greatest line."""
    others = [c for c in reviews.columns if c != "review_id"]
    latest = F.max_by(F.struct(*others), F.struct("file_name", "line_id")).alias("latest")
    return reviews.groupBy("review_id").agg(latest).select("review_id", *(F.col("latest")[c].alias(c) for c in others))


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest finished version of the table, or None."""
    versions = fs.matching(spark, f"{table.rstrip('/')}/version-*/_SUCCESS")
    return spark.read.parquet(versions[-1].rsplit("/", 1)[0]) if versions else None


def update_current(spark: SparkSession, table: str, new_lines: DataFrame) -> DataFrame:
    """Merge newly arrived lines into the table and return its new version.

    The order in which files arrive does not matter, and a file that is merged
    twice changes nothing.
    """
    arrived, current = delivered_reviews(new_lines), read_current(spark, table)
    merged = latest_deliveries(arrived if current is None else current.unionByName(arrived))
    number = len(fs.matching(spark, f"{table.rstrip('/')}/version-*"))
    merged.write.parquet(f"{table.rstrip('/')}/version-{number:08d}")
    return read_current(spark, table)


def current_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current reviews of all epoch export lines, written as a new table."""
    return update_current(spark, fresh_work_dir(spark, "current-reviews"), epoch_lines(spark, tables_dir))

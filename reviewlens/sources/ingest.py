"""Ingest of export lines into typed review tables and a quarantine.

Two dialects exist. The epoch feed writes review times as Unix seconds; the
ISO feed writes ``yyyy-MM-dd`` dates and pads some scores with spaces, which
its jobs strip. The ten-field schema is applied explicitly; nothing is
inferred. Lines that do not split into exactly ten fields go to the
quarantine table with their original text, so every input line lands in
exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.numbers import parse_int32, parse_int64
from reviewlens.sources.lines import FIELD_COUNT, read_lines, split_fields, well_formed

EPOCH = "epoch"
ISO = "iso"

REVIEWS = "reviews"
QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = ("file_name", "value", "n_fields")


def typed_columns(dialect: str) -> list[Column]:
    """The ten typed columns of a split line; bad numbers become NULL.

    ISO lines keep their date as text, and their score is stripped.
    """
    if dialect not in (EPOCH, ISO):
        raise ValueError(f"unknown dialect {dialect!r}; expected {EPOCH!r} or {ISO!r}")
    time = parse_int32("time").alias("review_time") if dialect == EPOCH else F.col("time").alias("review_date")
    return [
        parse_int64("id").alias("review_id"),
        F.col("product_id"),
        F.col("user_id"),
        F.col("profile_name"),
        parse_int32("helpfulness_numerator").alias("helpfulness_numerator"),
        parse_int32("helpfulness_denominator").alias("helpfulness_denominator"),
        parse_int32("score", strip=dialect == ISO).alias("score"),
        time,
        F.col("summary"),
        F.col("text"),
    ]


def parse_epoch_fields(fields: DataFrame) -> DataFrame:
    """Typed rows of ten-field epoch lines."""
    return well_formed(fields).select("line_id", *typed_columns(EPOCH))


def parse_lines(lines: DataFrame, dialect: str = EPOCH) -> DataFrame:
    """Typed rows of the ten-field lines."""
    return well_formed(split_fields(lines)).select("line_id", *typed_columns(dialect))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not have exactly ten fields, unchanged, with their count."""
    fields = split_fields(lines, keep=("line_id", "file_name", "value"))
    return (fields.where(F.col("n_fields") != FIELD_COUNT)
            .select("line_id", "file_name", "value", "n_fields"))


def sorted_lines(lines: DataFrame, dialect: str = EPOCH) -> DataFrame:
    """Every line once, as the row of the table it belongs to, which ``table`` names.

    A row of ``reviews`` holds the typed columns, one of ``quarantine`` the
    unchanged line; the other table's columns are NULL. Each line is read and
    split once for both.
    """
    fields = split_fields(lines, keep=("line_id", "file_name", "value"))
    good = F.col("n_fields") == FIELD_COUNT
    typed = F.struct(*typed_columns(dialect))
    raw = F.struct("file_name", "value", "n_fields")
    return (fields.select("line_id", F.when(good, typed).alias("typed"), F.when(~good, raw).alias("raw"),
                          F.when(good, REVIEWS).otherwise(QUARANTINE).alias("table"))
            .select("line_id", "typed.*", "raw.*", "table"))


def read_ingested(spark: SparkSession, output_path: str, table: str = REVIEWS) -> DataFrame:
    """The ``reviews`` or ``quarantine`` rows of an ingest's output."""
    rows = spark.read.parquet(output_path)
    if table == QUARANTINE:
        return rows.where(F.col("table") == QUARANTINE).select("line_id", *QUARANTINE_COLUMNS)
    return rows.where(F.col("table") == REVIEWS).drop("table", *QUARANTINE_COLUMNS)


def ingest(spark: SparkSession, input_path: str, output_path: str, dialect: str = EPOCH,
           mode: str = "errorifexists", text: bool = False) -> None:
    """Ingest job: line table in (raw text exports with ``text``), typed reviews and quarantined lines out.

    Both go out in one write, partitioned by ``table``, so an output is either
    whole or unfinished. ``read_ingested`` reads it. The default mode refuses to
    overwrite an existing output.
    """
    lines = read_lines(spark, input_path, text)
    sorted_lines(lines, dialect).write.mode(mode).partitionBy("table").parquet(output_path)

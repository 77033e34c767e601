"""Streaming versions of the ingest and the report jobs.

Export lines arrive as files in a folder and are read with Structured
Streaming's file source, whose offsets live in the job's checkpoint. The
batch operators of the library are reused unchanged on the streaming frames.

* Ingest writes Spark's exactly-once Parquet file sink (one query for both tables).
* Counts and means keep their running totals in the state store and write
  updated keys to a changelog table (``streaming.sinks``); the current result
  is each key's latest row. There is no watermark, so late lines still update
  their own year and no year is ever closed.
* Pair counts and first pairs keep each reviewer's products in the state store
  too. A batch reads the state of its own reviewers, never the whole history.

A job stopped at any point and started again with the same checkpoint and
output continues where it stopped: uncommitted batches are replayed and
committed batches are never written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.numbers import parse_int64
from reviewlens.operators.filters import filter_required_fields
from reviewlens.operators.pairs import first_pair_user_counts
from reviewlens.operators.words import top_k_by_count, top_k_by_label
from reviewlens.plans.epoch import summary_word_counts, yearly_mean_scores
from reviewlens.plans.iso import leading_word_counts_from_lines
from reviewlens.plans.tables import EPOCH_LINES, ISO_LINES, table_path
from reviewlens.session import fresh_work_dir
from reviewlens.sources import fs
from reviewlens.sources.ingest import EPOCH, parse_lines, read_ingested, sorted_lines
from reviewlens.sources.lines import LINE_SCHEMA, at_least_fields, split_fields
from reviewlens.streaming.sinks import commit_batch, latest_per_key, read_changelog


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob naming it."""
    if fs.is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def line_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of export lines from the Parquet line files at ``source``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source(spark, source))


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Ingest -----------------------------------------------------------------------


def start_ingest(spark: SparkSession, source: str, output: str, checkpoint: str,
                 files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Typed reviews and quarantined lines to ``output``, laid out as ``ingest`` does."""
    rows = sorted_lines(line_stream(spark, source, files_per_trigger), EPOCH)
    return _start(rows.writeStream.format("parquet").partitionBy("table").option("path", output), checkpoint, once)


# Running aggregates -----------------------------------------------------------

WORD_COUNT_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("word", T.StringType()),
                                  T.StructField("word_count", T.LongType())])
LEADING_COUNT_SCHEMA = T.StructType([T.StructField("year", T.StringType()), T.StructField("word", T.StringType()),
                                     T.StructField("word_count", T.LongType())])
MEAN_SCHEMA = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("year", T.IntegerType()),
                            T.StructField("avg_score", T.DoubleType())])


def _start_changelog(updates: DataFrame, output: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = (updates.writeStream.outputMode("update")
                     .foreachBatch(lambda batch, batch_id: commit_batch(batch, output, batch_id)))
    return _start(writer, checkpoint, once)


def start_word_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                      files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    counts = summary_word_counts(parse_lines(line_stream(spark, source, files_per_trigger), EPOCH))
    updates = counts.select(F.col("year").cast("int"), "word", "word_count")
    return _start_changelog(updates, output, checkpoint, once)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(read_changelog(spark, output, WORD_COUNT_SCHEMA), ["year", "word"], ["word_count"])


def read_top_words(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    """Top words over the full running counts, so later risers are ranked correctly."""
    return top_k_by_count(read_word_counts(spark, output), k).select("year", "word", "word_count", "rank")


def start_yearly_means(spark: SparkSession, source: str, output: str, checkpoint: str,
                       files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    means = yearly_mean_scores(parse_lines(line_stream(spark, source, files_per_trigger), EPOCH))
    return _start_changelog(means, output, checkpoint, once)


def read_yearly_means(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(read_changelog(spark, output, MEAN_SCHEMA), ["product_id", "year"], ["avg_score"])


def start_leading_word_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                              files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    counts = leading_word_counts_from_lines(line_stream(spark, source, files_per_trigger))
    return _start_changelog(counts, output, checkpoint, once)


def read_leading_words(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    counts = latest_per_key(read_changelog(spark, output, LEADING_COUNT_SCHEMA), ["year", "word"], ["word_count"])
    return top_k_by_label(counts, k)


# Per-reviewer state -------------------------------------------------------------

PAIR_DELTA_SCHEMA = T.StructType([T.StructField("product_a", T.StringType()),
                                  T.StructField("product_b", T.StringType()),
                                  T.StructField("users", T.LongType())])
FIRST_SEEN_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("product_id", T.StringType()),
                                  T.StructField("review_id", T.LongType())])


def start_pair_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                      files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Distinct common reviewers per pair, updated per batch.

    The stream keeps each (reviewer, product) edge once and is joined with itself
    on the reviewer. The join's state holds all earlier edges, so a new edge meets
    those of its own reviewer and no others are read. Each (reviewer, pair) comes
    out exactly once and adds one to the pair's count.
    """
    kept = filter_required_fields(parse_lines(line_stream(spark, source, files_per_trigger), EPOCH))
    edges = kept.select("user_id", "product_id").dropDuplicates(["user_id", "product_id"])
    pairs = (edges.withColumnRenamed("product_id", "product_a")
             .join(edges.withColumnRenamed("product_id", "product_b"), "user_id")
             .where(F.col("product_a") < F.col("product_b")))

    def process(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("users")), output, batch_id)

    return _start(pairs.writeStream.outputMode("append").foreachBatch(process), checkpoint, once)


def read_pair_counts(spark: SparkSession, output: str) -> DataFrame:
    deltas = read_changelog(spark, output, PAIR_DELTA_SCHEMA)
    return deltas.groupBy("product_a", "product_b").agg(F.sum("users").alias("common_users"))


def start_first_pairs(spark: SparkSession, source: str, output: str, checkpoint: str,
                      files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """The smallest Id of every (reviewer, product), from which first pairs follow.

    A late line with a smaller Id lowers its product's place and can so change
    the reviewer's first pair.
    """
    fields = at_least_fields(split_fields(line_stream(spark, source, files_per_trigger)), 3)
    seen = fields.groupBy("user_id", "product_id").agg(F.min(parse_int64("id")).alias("review_id"))
    return _start_changelog(seen, output, checkpoint, once)


def read_first_pair_counts(spark: SparkSession, output: str) -> DataFrame:
    """First pairs by the current Ids, so a reviewer counts only for the pair that is first now."""
    seen = latest_per_key(read_changelog(spark, output, FIRST_SEEN_SCHEMA), ["user_id", "product_id"], ["review_id"])
    return first_pair_user_counts(seen)


# Jobs over a tables folder: stream the whole table, then read the result ------


def _run(spark: SparkSession, start, source: str, purpose: str) -> str:
    work = fresh_work_dir(spark, purpose)
    start(spark, source, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return f"{work}/out"


def streaming_ingest_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, start_ingest, table_path(tables_dir, EPOCH_LINES), "stream-ingest")
    return read_ingested(spark, out)


def streaming_word_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, start_word_counts, table_path(tables_dir, EPOCH_LINES), "stream-word-counts")
    return read_word_counts(spark, out)


def streaming_top_words_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, start_word_counts, table_path(tables_dir, EPOCH_LINES), "stream-top-words")
    return read_top_words(spark, out)


def streaming_product_yearly_avg_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, start_yearly_means, table_path(tables_dir, EPOCH_LINES), "stream-means")
    return read_yearly_means(spark, out)


def streaming_product_pair_common_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, start_pair_counts, table_path(tables_dir, EPOCH_LINES), "stream-pairs")
    return read_pair_counts(spark, out)


def streaming_leading_words_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, start_leading_word_counts, table_path(tables_dir, ISO_LINES), "stream-leading-words")
    return read_leading_words(spark, out)


def streaming_first_pair_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, start_first_pairs, table_path(tables_dir, ISO_LINES), "stream-first-pairs")
    return read_first_pair_counts(spark, out)

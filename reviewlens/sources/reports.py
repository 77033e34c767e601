"""Text report sinks and their read-back.

Reports are sorted text lines. The multi-file form writes one part file per
range partition of a global sort, so reading the files in name order gives
the lines in report order; the single-file form sorts inside its one
partition. Both refuse to write into an existing folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_sorted_text(df: DataFrame, path: str, line: Column, order: list[Column | str],
                      single_file: bool = False) -> str:
    """Sort ``df`` by ``order`` and write ``line`` as text, failing if ``path`` exists.

    ``single_file`` moves all rows to one writer, which sorts them; use it only
    where one file is the requirement.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order) if single_file else df.orderBy(*order)
    ordered.select(line.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)
    return path


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder with ``line_no`` in file-name order, from 1.

    Numbering is distributed: each file split is read by one task with
    consecutive row ids, the per-split row counts (one row per split) get
    running offsets, and every line adds its offset. No task ever sees more
    than its own split.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
                .select(F.col("value").alias("line"),
                        F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_start"),
                        F.monotonically_increasing_id().alias("_id")))
    splits = raw.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    ordered = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(ordered), F.lit(0)))
    return (raw.join(offsets.select("_file", "_start", "_first", "_offset"), ["_file", "_start"])
               .select((F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line"))


def write_pair_users(pairs: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Stage (product_a, product_b, user_id) rows as 'a b<TAB>user' text lines."""
    line = F.concat(F.col("product_a"), F.lit(" "), F.col("product_b"), F.lit("\t"), F.col("user_id"))
    pairs.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)
    return path


def read_pair_users(spark: SparkSession, path: str) -> DataFrame:
    """Read staged 'a b<TAB>user' lines back into columns."""
    raw = spark.read.option("lineSep", "\n").text(path)
    pair = F.substring_index(F.col("value"), "\t", 1)
    return raw.select(F.substring_index(pair, " ", 1).alias("product_a"),
                      F.substring_index(pair, " ", -1).alias("product_b"),
                      F.substring_index(F.col("value"), "\t", -1).alias("user_id"))

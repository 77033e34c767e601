"""Export lines: reading them and splitting them into positional fields.

The review exports are comma-joined lines of ten positional fields. They are
not real CSV: the jobs split at every comma, ignoring quotes, after dropping
trailing commas, so a quoted comma or a missing text changes the field count
and the line is dropped by the report jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources import fs

# Names of the ten positional fields of an export line, in order.
FIELD_NAMES = (
    "id",
    "product_id",
    "user_id",
    "profile_name",
    "helpfulness_numerator",
    "helpfulness_denominator",
    "score",
    "time",
    "summary",
    "text",
)
FIELD_COUNT = len(FIELD_NAMES)

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("value", T.StringType(), False),
])


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored line table (``line_id``, ``file_name``, ``value``)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw export file, or a folder of them with its subfolders, as a line table.

    Only a line feed ends a line. ``file_name`` is the file's path below the
    folder, or its name for a single file. ``line_id`` is unique and increases
    along each file, but is not dense, and changes with the split layout.
    """
    top = fs.qualified(spark, path)
    location = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    without_host = F.regexp_replace(location, "^[a-z0-9]+:(//[^/]*)?", "")
    name = (F.col("_metadata.file_name") if fs.is_file(spark, path)
            else F.substring(without_host, F.lit(len(top) + 2), F.length(without_host)))
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
            .select(F.monotonically_increasing_id().alias("line_id"), name.alias("file_name"), F.col("value")))


def read_lines(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """Lines of a stored line table, or of raw text exports with ``text``."""
    return read_text_lines(spark, path) if text else read_line_table(spark, path)


def field_array(value: Column | str = "value") -> Column:
    """All comma-separated pieces of a line once its trailing commas are gone."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(F.rtrim(v, F.lit(",")), ",", -1)


def split_fields(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line with ``n_fields`` and the ten fields as strings.

    Fields past ``n_fields`` are NULL and pieces after the tenth are not
    returned. Columns named in ``keep`` are carried through unchanged.

    The fields come out of a one-element ``inline``: filters on them then
    stay above the generator instead of being pushed down with the split
    copied into every condition, so each line is split exactly once.
    """
    parts = F.col("_parts")
    fields = F.struct(F.size(parts).alias("n_fields"),
                      *[F.get(parts, i).alias(name) for i, name in enumerate(FIELD_NAMES)])
    return (lines.select(*keep, field_array().alias("_parts"))
                 .select(*keep, F.inline(F.array(fields))))


def well_formed(fields: DataFrame) -> DataFrame:
    """Lines with exactly ten fields, the only ones the report jobs read."""
    return fields.where(F.col("n_fields") == FIELD_COUNT)


def at_least_fields(fields: DataFrame, n: int) -> DataFrame:
    """Lines with at least ``n`` fields."""
    return fields.where(F.col("n_fields") >= n)

"""Export lines read as quoted CSV, where a record may span lines.

A field with commas, quotes or line breaks is wrapped in double quotes. A line
goes on with its file's previous record while that one has an open quote, unless
it begins like a new record, with a number and a comma. So broken records end
there, and quotes only need to be counted from the last such line on.

Files may be of any size: they are cut into blocks of lines, and what a block
needs to know of earlier ones is a single line number. Only lines around a record
of several lines are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.sources.ingest import EPOCH, QUARANTINE, REVIEWS, typed_columns
from reviewlens.sources.lines import FIELD_COUNT, FIELD_NAMES

# Line numbers that one block of a file covers.
BLOCK_LINES = 1 << 16


def quotes_in(text: Column | str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"')))


def join_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(file_name, line_id, record) with the number of each record's first line.

    Lines are joined by line feeds, and one carriage return at the end is dropped.
    """
    opens = F.col("value").rlike(r"\A[0-9]+,")
    blocks = lines.select("file_name", "line_id", "value", F.floor(F.col("line_id") / block_lines).alias("block"), opens.alias("opens"))
    last = (blocks.groupBy("file_name", "block").agg(F.max(F.when(F.col("opens"), F.col("line_id"))).alias("_last"))
            .withColumn("before", F.last("_last", True).over(
                Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))))
    within = Window.partitionBy("file_name", "block").orderBy("line_id")
    placed = (blocks.join(last.drop("_last"), ["file_name", "block"])
              .withColumn("section", F.coalesce(F.last(F.when(F.col("opens"), F.col("line_id")), True).over(within), "before"))
              # Whether the section may hold further lines; the last line of a block cannot know.
              .withColumn("alone", F.col("opens") & F.coalesce(F.lead("opens").over(within), F.lit(False))))
    rest = placed.where(~F.col("alone"))
    section = Window.partitionBy("file_name", "section").orderBy("line_id")
    # Finished records have even numbers of quotes, so the section's count tells whether the latest one is open.
    earlier = section.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.sum(quotes_in("value")).over(earlier), F.lit(0)) % 2 == 0
    joined = (rest.withColumn("first", F.when(starts, F.col("line_id"))).withColumn("first", F.last("first", True).over(section))
              .groupBy("file_name", F.col("first").alias("line_id"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_id", "value"))), lambda x: x["value"]), "\n")
                   .alias("record")))
    whole = placed.where("alone").select("file_name", "line_id", F.col("value").alias("record")).unionByName(joined)
    return whole.withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def quoted_fields(record: Column | str) -> Column:
    """Fields of a record: commas outside quotes separate, and outer quotes go.

    Separating commas become a mark. Marks in the text itself are escaped first,
    so that nothing can be taken for one.
    """
    mark, escape = "\x01,", "\x01"
    pieces = F.split(F.replace(record, F.lit(escape), F.lit(escape + ".")), '"', -1)
    marked = F.array_join(F.transform(pieces, lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(mark))).otherwise(piece)), '"')
    plain = lambda f: F.replace(f, F.lit(escape + "."), F.lit(escape))
    wrapped = lambda f: (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(F.split(marked, mark, -1), lambda f: plain(F.when(wrapped(f), inner(f)).otherwise(f)))


def sorted_records(lines: DataFrame, dialect: str = EPOCH) -> DataFrame:
    """Every record once, as a row of the ``reviews`` or the ``quarantine`` table, which ``table`` names.

    Reviews have an even number of quotes and ten fields; empty ones may follow.
    """
    parts = F.col("parts")
    split = join_records(lines).select("file_name", "line_id", "record", quoted_fields("record").alias("parts"))
    surplus = F.exists(F.slice(parts, FIELD_COUNT + 1, F.greatest(F.size(parts), F.lit(1))), lambda f: f != "")
    good = (quotes_in("record") % 2 == 0) & (F.size(parts) >= FIELD_COUNT) & ~surplus
    # A one-element ``inline`` keeps later filters from repeating the split.
    fields = F.struct(good.alias("good"), *[F.get(parts, i).alias(name) for i, name in enumerate(FIELD_NAMES)])
    rows = split.select("line_id", "file_name", "record", F.inline(F.array(fields)))
    return (rows.select("line_id", F.when(F.col("good"), F.struct(*typed_columns(dialect))).alias("typed"),
                        F.when(~F.col("good"), F.struct("file_name", F.col("record").alias("value"))).alias("raw"),
                        F.when(F.col("good"), REVIEWS).otherwise(QUARANTINE).alias("table"))
            .select("line_id", "typed.*", "raw.*", "table"))


def ingest_quoted(lines: DataFrame, output_path: str, dialect: str = EPOCH) -> None:
    """Write typed reviews and quarantined records in one go, partitioned by ``table``."""
    sorted_records(lines, dialect).write.partitionBy("table").parquet(output_path)


def read_quoted(spark: SparkSession, output_path: str, table: str = REVIEWS) -> DataFrame:
    """The ``reviews``, or the ``quarantine`` with line_id, file_name and value."""
    rows = spark.read.parquet(output_path).where(F.col("table") == table)
    return rows.drop("table", "file_name", "value") if table == REVIEWS else rows.select("line_id", "file_name", "value")

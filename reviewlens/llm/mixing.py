"""Mixing sources to target weights by capped water-filling.

Each source asks for its share of the mix by weight. No source may be repeated
more than ``max_epochs`` times; what a capped source cannot supply is shared out
again among the others by weight, until every target is feasible. Documents are
then repeated whole, plus one seeded fraction of the source, to meet the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored

MAX_EPOCHS = 3
# The documents of a source are ordered in this many independent parts.
ORDER_PARTS = 4096


def word_count(text: Column) -> Column:
    """Number of words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, repeating over the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", (F.pmod(F.row_number().over(order) - 1, F.lit(cycle)) + 1).cast("double"))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS, total: float | None = None) -> DataFrame:
    """Add ``target`` to a table with one row per source and its ``source_size`` and ``weight``.

    The mix has ``total`` words, or as many as all sources. With sources in
    order of cap / weight, those before the water level are exactly the ones
    that end at their cap, so one ordered pass over the source table replaces
    the repeated redistribution.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    order = Window.orderBy("_ratio", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    goal = F.sum("source_size").over(everything) if total is None else F.lit(float(total))
    levels = (sources.withColumn("_cap", cap).withColumn("_ratio", F.col("_cap") / F.col("weight"))
              .withColumn("_rank", F.row_number().over(order))
              .withColumn("_level", (goal - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                          / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))))
    # The first source that the level does not fill to its cap sets the level for all later ones.
    level = F.min(F.when(F.col("_level") < F.col("_ratio"), F.struct("_rank", "_level"))).over(everything)["_level"]
    return (levels.withColumn("_final", level)
            .withColumn("target", F.when(F.col("_final").isNull(), F.col("_cap"))
                        .otherwise(F.least(F.col("_cap"), F.col("_final") * F.col("weight"))).cast("double"))
            .drop("_cap", "_ratio", "_rank", "_level", "_final"))


def take_repetitions(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``taken``: the words that the mix takes from each document, repeats counted.

    Needs ``doc_id, source, size, source_size, target``. With e = target /
    source_size, every document is taken floor(e) times. The fraction that is
    left is filled in a seeded order of the source's documents; the one at which
    it is full is taken in part, so the sum is the target to one word. Running
    sums go over parts of a source first, so that no task holds a whole source.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    dealt = (documents.withColumn("_order", F.xxhash64("doc_id", F.lit(seed)))
             .withColumn("_part", F.shiftrightunsigned("_order", 52) % ORDER_PARTS)
             .withColumn("_whole", whole.cast("long"))
             .withColumn("_rest", F.round(F.col("target") - F.col("_whole") * F.col("source_size")).cast("long")))
    sizes = dealt.groupBy("source", "_part").agg(F.sum("size").alias("_size"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("source").alias("_s"), F.col("_part").alias("_p"),
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    inside = (Window.partitionBy("source", "_part").orderBy("_order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("_rest") - F.col("_before") - F.coalesce(F.col("_inside"), F.lit(0))
    return (dealt.withColumn("_inside", F.sum("size").over(inside))
            .join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
            .withColumn("taken", F.col("_whole") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left)))
            .drop("_order", "_part", "_whole", "_rest", "_s", "_p", "_before", "_inside"))


def mix_documents(documents: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = 0,
                  carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, source and the columns in ``carry``.

    Null and blank texts have size 0 and are never taken. A null source is a
    source of its own. An empty table gives no rows; other columns are ignored.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), *carry))
    sources = water_fill(cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), max_epochs)
    targets = sources.select(F.col("source").alias("_source"), "source_size", "target")
    with_targets = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return take_repetitions(with_targets, seed).select("doc_id", "size", "source_size", "target", "taken", "source",
                                                          *carry)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document for a mix of all sources."""
    return mix_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))

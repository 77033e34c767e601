"""Weighted rendezvous sharding.

Every (record key, shard) pair gets a pseudo-random draw, and the record goes to
the shard with the best draw after weighting. The choice depends on nothing but
the key and the shard list: adding a shard moves rows only into the new shard,
and removing one moves only its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 16
# Rows of a shard are numbered in this many independent parts.
SLOT_PARTS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of ``key`` among ``len(weights)`` shards; a null key hashes like any other value.

    The draw of a shard of weight w is -ln(u) / w with u uniform in (0, 1); the
    smallest wins, which gives each shard rows in proportion to its weight.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            raise ValueError("shard weights must be positive")
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(u) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_slots(rows: DataFrame, shard: str, key: str, slot: str = "slot", parts: int = SLOT_PARTS) -> DataFrame:
    """Add a gapless number from 0 within each shard.

    Rows of a shard are dealt to parts by a hash of the key and numbered inside
    each part; the parts' sizes (at most shards x parts rows) give the offsets.
    So no task holds a whole shard. Rows with equal keys get different slots.
    """
    # The rows' own columns stay together in a struct, so none can clash with those added here.
    dealt = rows.select(F.struct("*").alias("row"), F.col(shard).alias("shard"), F.col(key).alias("key"),
                        F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(parts)).alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    numbered = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("shard", "part").orderBy("key")))
    others = [F.col("row").getField(c).alias(c) for c in rows.columns if c != slot]
    return numbered.join(offsets, ["shard", "part"]).select(*others, (F.col("before") + F.col("rank") - 1).alias(slot))


def shard_documents(documents: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS,
                    key: str = "doc_id") -> DataFrame:
    """One row per document: key, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 length plus 1 (a null text counts as empty),
    ``grown_shard`` the shard with one more shard of average weight. The law is
    ``key``: key and shard list alone decide. An empty table gives no rows;
    other columns are ignored, whatever their names.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        F.col(key), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), [*weights, sum(weights) / len(weights)]).alias("grown_shard"))
    return number_slots(placed, "shard", key).select(
        key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards and slots of all documents."""
    return shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""The corpus pipeline: from raw documents to sharded training data.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last one adds shards. Stages are written as
Parquet, so a stopped run can go on after the last finished one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, minhash, mixing, quality, sharding
from reviewlens.llm.storage import stored
from reviewlens.session import fresh_work_dir
from reviewlens.sources import fs


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def _with_keys(docs: DataFrame) -> DataFrame:
    """The documents as ``key`` and ``row``; every row has a key of its own.

    That is the doc_id where it tells all rows apart. With repeated rows, or rows
    without a doc_id, the documents are stored once more with new keys.
    """
    doubtful = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL")
    if doubtful.isEmpty():
        return docs.select(F.col("doc_id").cast("long").alias("key"), F.struct("*").alias("row"))
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest doc_id.

    Repeated rows are near-duplicates too. A null doc_id comes after all others.
    """
    rows = _with_keys(docs)
    groups = minhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    named = groups.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", "row.doc_id"), "key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    kept = named.groupBy("component_id").agg(first.alias("key"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without too much benchmark text; each row is judged by its own text."""
    rows = _with_keys(docs)
    found = decontamination.contamination(rows.select(F.col("key").alias("doc_id"), "row.text"),
                                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(found.where("contaminated").select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, or left out, so that sources meet their targets.

    A document that the mix takes in part counts as whole from half of it on.
    Repeated rows are documents of their own.
    """
    rows = _with_keys(docs)
    mix = mixing.mix_documents(rows.select("key", F.coalesce("row.doc_id", "key").alias("doc_id"), "row.source", "row.text"),
                               carry=("key",))
    copies = F.sequence(F.lit(1), F.round(F.col("taken") / F.col("size")).cast("int"))
    taken = mix.where("2 * taken >= size AND size > 0").select("key", copies.alias("copies"))
    return rows.join(taken, "key").select("row", F.explode("copies")).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and their slot in it."""
    placed = docs.withColumn("shard", sharding.rendezvous_shard(F.col("doc_id"), (1.0,) * sharding.SHARDS))
    return sharding.number_slots(placed, "shard", "doc_id")


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """All stages over the documents of a tables folder.

    Each stage's result is written to a folder of its own under ``work_dir``, or to
    new folders without one. A run with the ``work_dir`` of a stopped one, over the
    same tables, goes on after the last finished stage.
    """
    work_dir = (work_dir or fresh_work_dir(spark, "pipeline")).rstrip("/")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        finished = fs.matching(spark, f"{work_dir}/{number}-{name}-*/_SUCCESS")
        if finished:
            docs = spark.read.parquet(finished[0].rsplit("/", 1)[0])
            continue
        path = f"{work_dir}/{number}-{name}-{uuid.uuid4().hex}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Exactly-once changelog tables for streaming jobs.

A changelog table is a Parquet table partitioned by ``batch_id`` and
``attempt``. Each micro-batch is written into an attempt folder of its own, and
counts once Spark has put its success marker there. Readers take the first
finished attempt of every batch and ignore all others. A batch replayed after a
restart is skipped when it has a finished attempt; its content is the same
anyway, as Structured Streaming replays a batch with the same offsets and state.
Nothing is moved or deleted, so this holds on object stores too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources import fs


def finished_attempts(spark: SparkSession, table: str) -> dict[int, str]:
    """The first finished attempt folder of every batch."""
    found: dict[int, str] = {}
    for marker in fs.matching(spark, f"{table.rstrip('/')}/batch_id=*/attempt=*/_SUCCESS"):
        folder = marker.rsplit("/", 1)[0]
        found.setdefault(int(folder.rsplit("/", 2)[1].removeprefix("batch_id=")), folder)
    return found


def commit_batch(df: DataFrame, table: str, batch_id: int) -> bool:
    """Write ``df`` as micro-batch ``batch_id`` of ``table`` unless that is already there."""
    batch = f"{table.rstrip('/')}/batch_id={batch_id}"
    if fs.matching(df.sparkSession, f"{batch}/attempt=*/_SUCCESS"):
        return False
    df.write.parquet(f"{batch}/attempt={uuid.uuid4().hex}")
    return True


def read_changelog(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Committed rows of a changelog table, with their ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    folders = list(finished_attempts(spark, table).values())
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", table).parquet(*folders).drop("attempt")


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns of each key's most recent batch."""
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])

"""Session helpers: building a session and locating shared working storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Adaptive execution re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "reviewlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and working tables.

    Taken from ``spark.checkpoint.dir`` (or a directory already set on the
    context); jobs that cut lineage or stage tables need it set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/reviewlens-work/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared checkpoint root and read from there.

    Iterative jobs go on from the files, so no round repeats the ones before it,
    even after an executor is lost.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, purpose: str, keys: list[str]) -> DataFrame:
    """Like ``stored``, in buckets of ``keys``: joins on these keys do not shuffle it again."""
    spark, name = df.sparkSession, f"reviewlens_{uuid.uuid4().hex}"
    # Fewer buckets than a shuffle has partitions would not be used by joins.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, *keys).option("path", fresh_work_dir(spark, purpose)).saveAsTable(name)
    table = spark.table(name)
    # The files stay; only the name is not needed any more.
    spark.sql(f"DROP TABLE {name}")
    return table

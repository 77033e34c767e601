"""Storing intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlens.session import fresh_work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read from there.

    Later steps start from the files, so they neither repeat the work nor lose
    it with an executor.
    """
    path = fresh_work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

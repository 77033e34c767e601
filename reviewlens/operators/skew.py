"""Skew-safe joins of per-key values back onto rows.

Several jobs compute something per reviewer or per product and then need it
on every row of that key. A plain shuffle join sends all rows of a key to one
task, and one power reviewer or hot product may hold a large share of all
rows. Here the heaviest keys are found from an aggregate (computed with
map-side partial aggregation, so it is skew-free), their rows are spread over
several salt buckets, and only the per-key side is replicated for them.

Every key above the threshold is split, however many there are. The hot-key
table holds at most one key per ``threshold`` rows, so it is broadcast: the rows
are then shuffled once, not a second time only to find out which keys are hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per key above which a key is treated as hot.
DEFAULT_HOT_THRESHOLD = 100_000
# Salt buckets a hot key's rows are spread over.
DEFAULT_SALTS = 64


def hot_keys(key_counts: DataFrame, key: str | list[str], count_col: str,
             threshold: int = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """All keys with more than ``threshold`` rows."""
    keys = [key] if isinstance(key, str) else list(key)
    return key_counts.where(F.col(count_col) > threshold).select(*keys, count_col)


def salted_rows(rows: DataFrame, key: str, salt_by: list[Column | str], hot: DataFrame,
                salts: int = DEFAULT_SALTS, salt: str = "_salt") -> DataFrame:
    """``rows`` with a salt in ``[0, salts)`` from a hash of ``salt_by`` for hot keys, and 0 for all others."""
    flag = F.broadcast(hot.select(key).withColumn("_hot", F.lit(True)))
    salt_cols = [F.col(c) if isinstance(c, str) else c for c in salt_by]
    return (rows.join(flag, key, "left")
                .withColumn(salt, F.when(F.col("_hot"), F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
                                   .otherwise(F.lit(0).cast("bigint")))
                .drop("_hot"))


def salted_values(per_key: DataFrame, key: str, hot: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """``per_key`` with ``_salt``: one row per salt for hot keys, one with salt 0 for all others."""
    flag = F.broadcast(hot.select(key).withColumn("_hot", F.lit(True)))
    return (per_key.join(flag, key, "left")
                   .withColumn("_salt", F.explode(
                       F.when(F.col("_hot"), F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint")))
                        .otherwise(F.array(F.lit(0).cast("bigint")))))
                   .drop("_hot"))


def salted_join(rows: DataFrame, per_key: DataFrame, key: str, salt_by: list[Column | str],
                hot: DataFrame, salts: int = DEFAULT_SALTS, how: str = "inner") -> DataFrame:
    """Join ``per_key`` (unique in ``key``) onto ``rows`` without a hot-key task.

    Rows of hot keys are spread over salts, and ``per_key`` rows of hot keys
    are replicated once per salt. The join is then an equi-join on (key, salt).
    """
    return salted_rows(rows, key, salt_by, hot, salts).join(
        salted_values(per_key, key, hot, salts), [key, "_salt"], how).drop("_salt")


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, salt_by: list[Column | str],
                 key_counts: DataFrame | None = None, count_col: str = "n",
                 threshold: int = DEFAULT_HOT_THRESHOLD, salts: int = DEFAULT_SALTS, how: str = "inner") -> DataFrame:
    """``rows`` joined with per-key values, hot keys salted.

    ``key_counts`` holds the row count of each key in ``count_col``; when it
    is not given it is computed from ``rows`` with a grouped count.
    """
    if key_counts is None:
        key_counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    hot = hot_keys(key_counts, key, count_col, threshold)
    return salted_join(rows, per_key, key, salt_by, hot, salts, how)

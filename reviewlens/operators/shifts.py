"""Days at which the level of a series of scores changes for good.

The scores of a key are divided into periods so that squared differences from
period means, plus a price per change, are least. Scores are first summed up by
day, so a key has at most as many rows as the calendar has days, and the division
is found exactly with one pass over the days.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Price of a change, in variances times the logarithm of the number of scores.
PRICE = 3.0
# Costs closer than this part of their size are equal.
TOLERANCE = 1e-9


def change_points(n: np.ndarray, total: np.ndarray, squares: np.ndarray) -> list[int]:
    """Indices of the days at which new periods start, from daily counts, sums and sums of squares.

    At equal cost fewer periods win, then earlier changes.
    """
    count, level, energy = (np.append(0.0, np.cumsum(x, dtype=np.float64)) for x in (n, total, squares))
    all_scores = count[-1]
    spread = energy[-1] - level[-1] ** 2 / all_scores
    price = PRICE * spread / all_scores * math.log(all_scores)
    days = len(n)
    best, periods, next_start = np.zeros(days + 1), np.zeros(days + 1, np.int64), np.full(days + 1, days)
    for i in range(days - 1, -1, -1):
        # The first period from day i ends before day k; the days from k on are divided already.
        k = np.arange(i + 1, days + 1)
        cost = energy[k] - energy[i] - (level[k] - level[i]) ** 2 / (count[k] - count[i]) + best[k]
        cost[:-1] += price
        equal = cost <= cost.min() + TOLERANCE * spread
        fewest = np.where(equal, periods[k], days + 1)
        chosen = int(fewest.argmin())
        best[i], periods[i], next_start[i] = cost[chosen], fewest[chosen] + 1, k[chosen]
    changes, i = [], int(next_start[0])
    while i < days:
        changes.append(i)
        i = int(next_start[i])
    return changes


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Changes of every key from its daily sums; a key's rows follow each other in order of days."""
    key, days = None, []

    def changes():
        day, n, total, squares = (np.array(c) for c in zip(*days))
        starts = [0, *change_points(n, total, squares), len(n)]
        means = [total[a:b].sum() / n[a:b].sum() for a, b in zip(starts, starts[1:])]
        return [(key, int(day[s]), *pair) for s, pair in zip(starts[1:-1], zip(means, means[1:]))]

    schema = pa.schema([("key", pa.string()), ("day", pa.int32()), ("before", pa.float64()), ("after", pa.float64())])
    for batch in batches:
        out = []
        for name, *row in zip(*(batch.column(c).to_pylist() for c in ("key", "day", "n", "total", "squares"))):
            if name != key:
                out += changes() if days else []
                key, days = name, []
            days.append(row)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    if days and (out := changes()):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def score_shifts(scores: DataFrame, key: str, day: str = "day", score: str = "score") -> DataFrame:
    """key, change_date, avg_before, avg_after for every lasting change; ``day`` counts days since 1970."""
    s = F.col(score).cast("long")
    daily = scores.groupBy(F.col(key).alias("key"), F.col(day).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(s).alias("total"), F.sum(s * s).alias("squares"))
    # A change costs more than it can save unless there are more scores than PRICE times their logarithm.
    n, total, squares = F.sum("n"), F.sum("total"), F.sum("squares")
    changing = (daily.groupBy("key").agg(n.alias("_n"), (n * squares > total * total).alias("_varies"))
                .where((F.col("_n") > PRICE * F.log("_n")) & F.col("_varies")).select("key"))
    found = (daily.join(changing, "key", "left_semi").repartition("key").sortWithinPartitions("key", "day")
             .mapInArrow(_shifts, "key string, day int, before double, after double"))
    return found.select(F.col("key").alias(key), F.date_from_unix_date("day").alias("change_date"),
                        F.col("before").alias("avg_before"), F.col("after").alias("avg_after"))

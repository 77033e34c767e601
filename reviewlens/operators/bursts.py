"""Periods in which a word is used far more often than usual.

Every month is calm or bursting. In a burst a word turns up twice as often as
overall. Entering a burst has a price, so short random peaks do not count. The
cheapest course of states is found exactly, month by month, for many words at
once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATE = 2.0


def burst_states(counts: np.ndarray, rows: np.ndarray, share: np.ndarray, rate: float = RATE) -> np.ndarray:
    """Whether each word (row) bursts in each month (column), by the cheapest course of states.

    ``counts`` has the rows with the word, ``rows`` all rows of the month, and
    ``share`` the word's share overall. At equal cost a month is calm.
    """
    others = rows - counts
    # What a bursting month costs more than a calm one.
    extra = -(counts * math.log(rate) + others * (np.log1p(-rate * share) - np.log1p(-share))[:, None])
    start = math.log(len(rows))
    calm, burst = np.zeros(len(counts)), np.full(len(counts), np.inf)
    stays, enters = np.zeros(counts.shape, bool), np.zeros(counts.shape, bool)
    for m in range(len(rows)):
        enters[:, m] = burst > calm + start
        stays[:, m] = burst < calm
        calm, burst = np.minimum(calm, burst), np.minimum(burst, calm + start) + extra[:, m]
    states = np.zeros(counts.shape, bool)
    bursting = burst < calm
    for m in reversed(range(len(rows))):
        states[:, m] = bursting
        bursting = np.where(bursting, ~enters[:, m], stays[:, m])
    return states


def _bursts(months: list[int], rows: np.ndarray):
    place = {month: i for i, month in enumerate(months)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words = batch.column("word").to_pylist()
            counts = np.zeros((len(words), len(rows)))
            for i, used in enumerate(batch.column("used").to_pylist()):
                for entry in used:
                    counts[i, place[entry["month"]]] = entry["n"]
            states = burst_states(counts, rows, counts.sum(1) / rows.sum())
            edges = np.diff(states.astype(np.int8), axis=1, prepend=0, append=0)
            (word, first), (_, after) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            total = np.concatenate([np.zeros((len(words), 1)), counts.cumsum(1)], 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[i] for i in word], pa.string()), pa.array([months[m] for m in first], pa.int32()),
                 pa.array([months[m - 1] for m in after], pa.int32()),
                 pa.array((total[word, after] - total[word, first]).astype(np.int64))],
                ["word", "first_month", "last_month", "reviews"])
    return find


def word_bursts(texts: DataFrame, month: str = "month", words: str = "words") -> DataFrame:
    """word, first_month, last_month, reviews for every burst, from rows with a month and their distinct words.

    Months are numbers that grow with time. Those without rows are skipped. Words
    in half of all rows or more never burst.
    """
    per_month = texts.groupBy(month).agg(F.count(F.lit(1)).alias("n")).orderBy(month).collect()
    rows = np.array([r["n"] for r in per_month], np.float64)
    uses = texts.select(F.col(month).alias("month"), F.explode(words).alias("word")).groupBy("word", "month").agg(
        F.count(F.lit(1)).alias("n"))
    # A month's rows with the word save at most ln(rate) each, so rarer words cannot pay for a start.
    least = math.log(max(len(rows), 1)) / math.log(RATE)
    courses = (uses.groupBy("word").agg(F.collect_list(F.struct("month", "n")).alias("used"), F.sum("n").alias("total"))
               .where((F.col("total") >= least) & (RATE * F.col("total") < float(rows.sum()))).select("word", "used"))
    return courses.mapInArrow(_bursts([r[month] for r in per_month], rows),
                              "word string, first_month int, last_month int, reviews long")

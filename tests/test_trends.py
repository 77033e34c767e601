"""Bursts, shifts and distinctive words against plain searches on small made-up series."""

import math
import random
from collections import Counter
from datetime import date
from itertools import combinations, product

import numpy as np

import pytest

from reviewlens.operators import words
from reviewlens.operators.bursts import burst_states
from reviewlens.operators.shifts import score_shifts
from reviewlens.plans.trends import summary_bursts


def test_states_cost_least_of_all_courses():
    rng = np.random.default_rng(1)
    rows = np.array([30.0, 12, 25, 40, 18, 22, 9])
    counts = np.minimum(rng.integers(0, 12, (60, 7)) * rng.integers(0, 2, (60, 7)), rows * 0.4).astype(int)
    counts = counts[counts.sum(1) > 0]
    found = burst_states(counts, rows, counts.sum(1) / rows.sum())

    def cost(word, course):
        p, out, before = word.sum() / rows.sum(), 0.0, False
        for r, d, bursting in zip(word, rows, course):
            q = 2 * p if bursting else p
            out -= r * math.log(q) + (d - r) * math.log(1 - q)
            out += math.log(len(rows)) * (bursting and not before)
            before = bursting
        return out
    for word, states in zip(counts, found):
        assert cost(word, states) <= min(cost(word, c) for c in product([False, True], repeat=7)) + 1e-9
    assert found.any()


def test_summary_bursts(spark):
    # Invented summaries: "recall" fills two neighbouring months, across a year's end; "tea" is everywhere.
    months = [f"2009-{m:02}" for m in range(6, 13)] + [f"2010-{m:02}" for m in range(1, 8)]
    rows = [(int(np.datetime64(f"{m}-15", "s").astype(int)), "tea recall, recall" if m in ("2009-12", "2010-01") and i < 15 else "tea",)
            for m in months for i in range(20)]
    rows += [(None, "recall"), (0, "recall"), (2**40, "recall"), (rows[0][0], None), (rows[0][0], "")]
    table = spark.createDataFrame(rows, "review_time long, summary string")
    assert [tuple(r) for r in summary_bursts(table).collect()] == [("recall", "2009-12", "2010-01", 30)]
    assert summary_bursts(table.limit(0)).count() == 0


def plain_shifts(scores):
    """[(day, mean before, mean after)] from (day, score) pairs, by trying every division"""
    days = sorted({d for d, _ in scores})
    values = [s for _, s in scores]
    mean = sum(values) / len(values)
    variance = sum((s - mean) ** 2 for s in values) / len(values)

    def periods(starts):
        bounds = [days[0], *starts, math.inf]
        return [[s for d, s in scores if a <= d < b] for a, b in zip(bounds, bounds[1:])]

    def cost(starts):
        spread = sum(sum((s - sum(p) / len(p)) ** 2 for s in p) for p in periods(starts))
        return round(spread + 3 * variance * math.log(len(values)) * len(starts), 7), len(starts), starts
    starts = min(cost(c) for k in range(len(days)) for c in combinations(days[1:], k))[2]
    means = [sum(p) / len(p) for p in periods(starts)]
    return list(zip(starts, means, means[1:]))


def test_shifts_match_the_best_of_all_divisions(spark):
    rng = random.Random(2)
    series = {"flat": [(d, 4) for d in range(9)], "one": [(5, 1)], "day": [(3, 1), (3, 5)] * 9}
    for k in range(40):
        level = rng.randrange(6)
        series[f"p{k}"] = []
        for day in range(rng.randrange(1, 10)):
            level = rng.randrange(6) if rng.random() < 0.3 else level
            series[f"p{k}"] += [(day * 3 - 9, min(5, level + (rng.random() < 0.2))) for _ in range(rng.randrange(1, 9))]
    table = spark.createDataFrame([(k, d, s) for k, rows in series.items() for d, s in rows], "product_id string, day int, score int")
    found = Counter((r.product_id, (r.change_date - date(1970, 1, 1)).days, round(r.avg_before, 9),
                     round(r.avg_after, 9)) for r in score_shifts(table.repartition(3), "product_id").collect())
    want = Counter((k, d, round(a, 9), round(b, 9)) for k, rows in series.items() for d, a, b in plain_shifts(rows))
    assert found == want and len(want) > 10


def plain_distinctive_words(rows, k):
    """{(group, rank, word, occurrences, rounded weight)} from (group, word) pairs"""
    here, everywhere, size = Counter(rows), Counter(w for _, w in rows), Counter(g for g, _ in rows)
    found = {}
    for (group, word), a in here.items():
        b, n, m = everywhere[word] - a, size[group], len(rows) - size[group]
        if group is not None and word is not None and a * m > b * n:
            p = (a + b) / (n + m)
            found.setdefault(group, []).append((-2 * (a * math.log(a / (n * p)) + (b * math.log(b / (m * p)) if b else 0)), word, a))
    return {(g, r, w, a, round(-x, 6)) for g, best in found.items() for r, (x, w, a) in enumerate(sorted(best)[:k], 1)}


@pytest.mark.parametrize("common", [0, 12, 20_000])
def test_distinctive_words(spark, monkeypatch, common):
    monkeypatch.setattr(words, "MAX_COMMON_WORDS", common)
    rng = random.Random(4)
    # Invented words; groups prefer some of them, and there are groups and words that are null or empty.
    rows = [(g, f"w{min(int(rng.expovariate(0.2)), 30) + (i % 3 == 0) * 7 * i % 40}") for i, g in
            enumerate(rng.choices(["a", "b", "B", "", None], [9, 4, 2, 1, 1], k=900))]
    rows += [("a", None), (None, None), ("b", ""), ("only", "w1"), ("only", "w1")]
    found = words.distinctive_words(spark.createDataFrame(rows, "product_id string, word string"), 5)
    assert {(*r[:4], round(r.weight, 6)) for r in found.collect()} == plain_distinctive_words(rows, 5)
    # Words are taken from their source once; everything else starts from the stored counts.
    assert "ExistingRDD" not in found._jdf.queryExecution().sparkPlan().toString()

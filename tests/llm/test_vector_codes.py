import hashlib
import math

import numpy as np
import pytest

from reviewlens.llm import vector_codes


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """{vec_id: (code, error, label error, digest)} in plain Python integers"""
    good = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and None not in v and all(map(math.isfinite, v)))
    width = len(good[0][1]) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in good[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda book, part: min((far(part, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, v, _ in good:
                members[best(book, cut(v)[p])[1]].append(cut(v)[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    coded = [(i, label, [best(book, part) for book, part in zip(books, cut(v))]) for i, v, label in good]
    errors = {}
    for _, label, found in coded:
        errors[label] = errors.get(label, 0) + sum(d for d, _ in found)
    return {i: ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), errors[label], digest)
            for i, label, found in coded}


@pytest.mark.parametrize("n", [200, 5])
def test_codes_match_plain_integers(spark, n):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-3, 4, 16) / 8 + (i % 3) * 0.01).tolist(), None if i % 5 == 0 else i % 4) for i in range(n)]
    rows += [(900, rows[0][1], 1), (901, None, 1), (902, [None] * 16, 1), (903, [float("nan")] * 16, 2),
             (904, [float("-inf")] * 16, 2), (905, [1000.5] * 16, 3)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                  "vec_id long, embedding array<double>, label int, error int, code string").repartition(5)
    assert {r.vec_id: tuple(r)[1:] for r in vector_codes.compress_vectors(table).collect()} == plain_codes(rows)


def test_tree_finds_the_nearest_of_many_points():
    rng = np.random.default_rng(4)
    points, rows = rng.integers(-9, 9, (300, 3)), rng.integers(-12, 12, (500, 3))
    points[150:] = points[:150]
    index, best = vector_codes.Gnat(points).nearest(rows)
    distances = vector_codes.squared_distances(rows, points)
    assert (index == distances.argmin(1)).all() and (best == distances.min(1)).all()


def test_other_lengths_huge_components_and_no_rows(spark):
    rows = [(0, [1.0, 2.0], 1), (1, [], 1), (2, [0.0] * 8, 1), (3, [1e300] * 8, 1), (4, [0.0] * 16, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(r.vec_id for r in vector_codes.compress_vectors(table).collect()) == [2, 3]
    empty = vector_codes.compress_vectors(table.limit(0))
    assert (empty.count(), empty.columns) == (0, vector_codes.compress_vectors(table).columns)

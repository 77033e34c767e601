"""Product quantisation: vectors as short codes over learned codebooks.

Vectors become integers and are cut into equal parts. Every part position has a
codebook, learned by a fixed number of k-means rounds in exact integer
arithmetic, so results do not depend on how the rows are spread.

The nearest entry is found with a GNAT (geometric near-neighbour access tree).
Some entries are split points, and every other entry belongs to its nearest one.
For each split point and each such group, the tree holds the range of distances
between them. By the triangle inequality, these ranges exclude whole groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.storage import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Integer steps per unit of a component.
SCALE = 4096
# Split points of one tree node; as many entries or fewer are a leaf.
SPLIT_POINTS = 4
# Relative margin that covers rounding when distances are compared as floating-point numbers.
MARGIN = 1e-9


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row to every point, all integers."""
    return np.stack([((rows - p) ** 2).sum(1) for p in points], 1)


class Gnat:
    """Nearest points, ties to the lowest index, of a set of integer points."""

    def __init__(self, points: np.ndarray, ids: np.ndarray | None = None):
        ids = np.arange(len(points)) if ids is None else ids
        # Each further split point is the one farthest from those before it.
        split = [0]
        nearest = squared_distances(points, points[:1])[:, 0]
        while len(split) < min(SPLIT_POINTS, len(points)):
            nearest[split] = -1
            split.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(points, points[split[-1:]])[:, 0])
        others = np.setdiff1d(np.arange(len(points)), split)
        self.points, self.ids, self.groups = points[split], ids[split], []
        if len(others):
            distances = squared_distances(points[others], self.points)
            owner = distances.argmin(1)
            for k in np.unique(owner):
                members, away = others[owner == k], np.sqrt(distances[owner == k])
                self.groups.append((Gnat(points[members], ids[members]), away.min(0), away.max(0)))

    def search(self, rows: np.ndarray, best: np.ndarray, index: np.ndarray) -> None:
        """Lower ``best`` (squared distance) and ``index`` of each row to its nearest point here, in place."""
        distances = squared_distances(rows, self.points)
        for k, i in enumerate(self.ids):
            closer = (distances[:, k] < best) | ((distances[:, k] == best) & (i < index))
            best[closer], index[closer] = distances[closer, k], i
        away = np.sqrt(distances)
        for group, nearest, farthest in self.groups:
            # A group is left out only where all of it is strictly farther than the best so far.
            reach = np.sqrt(best)[:, None]
            slack = MARGIN * (away + reach + farthest)
            beyond = ((away - reach > farthest + slack) | (away + reach < nearest - slack)).any(1)
            rest = np.flatnonzero(~beyond)
            if len(rest):
                sub_best, sub_index = best[rest], index[rest]
                group.search(rows[rest], sub_best, sub_index)
                best[rest], index[rest] = sub_best, sub_index

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the nearest point, squared distance) of every row."""
        best = np.full(len(rows), np.iinfo(np.int64).max)
        index = np.full(len(rows), np.iinfo(np.int64).max)
        self.search(rows, best, index)
        return index, best


def component_limit(width: int) -> int:
    """Largest integer component for which squared distances of ``width`` components fit into a long."""
    return min(math.isqrt((1 << 61) // width) // 2, (1 << 31) - 1)


def _integers(limit: int):
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.array(batch.column("embedding").to_pylist(), np.float64)
                rows = np.floor(np.clip(rows, -limit / SCALE, limit / SCALE) * SCALE).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(list(rows))],
                                                 ["vec_id", "label", "vector"])
    return scale


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _assign(trees: list[Gnat], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part of every row."""
    found = [tree.nearest(part) for tree, part in zip(trees, np.split(rows, len(trees), 1))]
    return np.stack([i for i, _ in found], 1), np.stack([d for _, d in found], 1)


def _entry_sums(codebooks: np.ndarray):
    """Sums of the parts assigned to every entry, then their numbers, as one row a cell."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(book) for book in codebooks]
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _rows(batch)
                index, _ = _assign(trees, rows)
                for p, part in enumerate(np.split(rows, parts, 1)):
                    np.add.at(sums[p], index[:, p], part)
                    counts[p] += np.bincount(index[:, p], minlength=entries)
        cells = np.concatenate([sums.ravel(), counts.ravel()])
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], ["cell", "total"])
    return add_up


def _codes(codebooks: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(book) for book in codebooks]
        for batch in batches:
            if batch.num_rows:
                index, distances = _assign(trees, _rows(batch))
                codes = ["".join(f"{i:02x}" for i in row) for row in index.tolist()]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes),
                                                  pa.array(distances.sum(1))], ["vec_id", "label", "code", "error"])
    return encode


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of integer ``vectors`` (vec_id, vector).

    They start as the parts of the vectors with the smallest vec_ids. A round
    moves each entry to the floored mean of the parts nearest to it. The driver
    holds codebooks only, whose size does not depend on the number of vectors.
    """
    first = [r.vector for r in vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()]
    codebooks = np.stack(np.split(np.array(first, np.int64), parts, 1))
    for _ in range(rounds):
        cells = vectors.mapInArrow(_entry_sums(codebooks), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
        totals = np.zeros(codebooks.size + codebooks.shape[0] * codebooks.shape[1], np.int64)
        for cell, total in cells.collect():
            totals[cell] = total
        sums, counts = totals[:codebooks.size].reshape(codebooks.shape), totals[codebooks.size:].reshape(codebooks.shape[:2])
        codebooks = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], codebooks)
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as comma-joined decimal numbers."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """One row per vector: vec_id, code, error, label_error, codebooks_sha256.

    ``code`` has two hex digits per part, so there are at most 256 ``entries``.
    ``error`` is the squared distance between the integer vector and its code's
    entries, and ``label_error`` its sum over the vectors with the same label, a
    null one included. Vectors that are null or hold null or non-finite
    components are left out. So are those whose length is not that of the first
    vector (by vec_id) that can be cut into equal parts. Components too large for
    exact distances, above 2**16 in ordinary vectors, count as the largest
    allowed. Repeated rows are vectors of their own.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = embeddings.select("vec_id", "label", "embedding").where(usable)
    sized = vectors.where((F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    first = sized.select("vec_id", F.size("embedding").alias("size")).orderBy("vec_id", "size").first()
    kinds = [embeddings.schema[c] for c in ("vec_id", "label")]
    if first is None:
        rest = [("code", T.StringType()), ("error", T.LongType()), ("label_error", T.LongType()), ("codebooks_sha256", T.StringType())]
        return embeddings.sparkSession.createDataFrame([], T.StructType([kinds[0], *(T.StructField(*c) for c in rest)]))
    scaled = stored(vectors.where(F.size("embedding") == first["size"]).mapInArrow(
        _integers(component_limit(first["size"] // parts)),
        T.StructType([*kinds, T.StructField("vector", T.ArrayType(T.IntegerType()))])))
    codebooks = learn_codebooks(scaled, parts, entries, rounds)
    coded = stored(scaled.mapInArrow(_codes(codebooks), T.StructType([
        *kinds, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

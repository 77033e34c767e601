"""Near-duplicate embeddings by random-hyperplane hashing.

Vectors on the same sides of a table's hyperplanes share a bucket; with several
tables, vectors with a small angle share one almost surely. Inside buckets the
exact cosine decides, and linked vectors are joined to components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.groups import by_task, connect, deal_to_tasks, link_members
from reviewlens.llm.hashing import mix, seeded
from reviewlens.llm.storage import stored

MIN_COSINE = 0.93
# Chance that two vectors just at the wanted cosine meet in no table.
MISS_CHANCE = 1e-4
# Vectors that a bucket would hold if they were spread evenly.
BUCKET_ROWS = 1024
BLOCK_ROWS = 1024
SEED = 20


def table_shape(n_vectors: int, min_cosine: float = MIN_COSINE, miss_chance: float = MISS_CHANCE) -> tuple[int, int]:
    """(tables, hyperplanes per table) that keep buckets and the chance of a miss at one size for any input."""
    planes = max(1, math.ceil(math.log2(max(n_vectors, 2) / BUCKET_ROWS)))
    same_side = 1 - math.acos(min_cosine) / math.pi
    return math.ceil(math.log(miss_chance) / math.log(1 - same_side**planes)), planes


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = np.array(pc.list_flatten(column), np.float64).reshape(n, -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _buckets(tables: int, planes: int):
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals: dict[int, np.ndarray] = {}
        weights = np.uint64(1) << np.arange(planes, dtype=np.uint64)
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                size = int(size)
                if size not in normals:
                    normals[size] = np.random.default_rng(SEED).standard_normal((size, tables * planes))
                sides = unit_rows(part.column("embedding"), len(part)) @ normals[size] > 0
                code = (sides.reshape(len(part), tables, planes) * weights).sum(2, dtype=np.uint64)
                space = mix(part.column("label").to_numpy().astype(np.uint64) * np.uint64(1 << 32) + np.uint64(size))
                keys = mix(mix(code + seeded(tables, 3)) + space[:, None]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(list(keys), pa.list_(pa.int64()))], ["vec_id", "buckets"])
    return hash_vectors


def _links(min_cosine: float):
    def work(rows: pa.Table) -> list:
        n = len(rows)
        ids, copies = rows["vec_id"].to_pylist(), rows["copies"].to_numpy()
        vectors = unit_rows(rows["embedding"], n)
        buckets = np.array(pc.list_flatten(rows["buckets"]), np.int64).reshape(n, -1)
        block, home = rows["block"].to_numpy(), rows["home"].to_numpy()
        table = int(np.argmax(buckets[0] == rows["bucket"][0].as_py()))
        close = vectors @ vectors.T >= min_cosine
        np.fill_diagonal(close, False)
        # Most vectors have no neighbour and need no search.
        some = np.flatnonzero(close.any(1))
        found = [(ids[some[i]], ids[some[j]], 0)
                 for i, j in link_members(len(some), lambda i, rest: close[some[i], some[rest]])]
        for i in some:
            near = np.flatnonzero(close[i])
            # A pair counts once: in the first table where it meets, and for one block in its home task.
            first = (buckets[near] == buckets[i]).argmax(1) == table
            weight = int(copies[near[first & ((block[near] != block[i]) | home[i])]].sum())
            if weight:
                found.append((ids[i], ids[i], weight))
        return list(zip(*found))
    return work


def link_embeddings(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are linked when their labels are equal and their cosine is at least
    ``min_cosine``; ``n_links`` counts the other vectors linked directly, and
    ``component_id`` is the smallest vec_id within reach. Vectors without a label
    or a direction, and vectors of different lengths, are not linked. ``vec_id``
    identifies a vector.
    """
    vectors = embeddings.select("vec_id", "label", "embedding")
    usable = vectors.where(F.col("label").isNotNull() & comparable(F.col("embedding")))
    # Equal vectors are one member with a number of copies.
    classes = stored(usable.groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    tables, planes = table_shape(classes.count(), min_cosine)
    hashed = stored(classes.select("vec_id", F.col("label").cast("long").alias("label"), "embedding",
                                   F.size("embedding").alias("size"))
                    .mapInArrow(_buckets(tables, planes), "vec_id long, buckets array<long>"))
    tasks = deal_to_tasks(hashed.select("vec_id", F.explode("buckets").alias("bucket")), "bucket", "vec_id", BLOCK_ROWS)
    found = stored(by_task(tasks.join(hashed, "vec_id").join(classes.select("vec_id", "embedding", "copies"), "vec_id"),
                           _links(min_cosine), ("a", "b", "weight")))
    links = found.groupBy("a").agg(F.sum("weight").alias("_links"))
    roots = connect(found.select("a", "b")).withColumnRenamed("node", "a")
    about = (classes.withColumnRenamed("vec_id", "a").join(links, "a", "left").join(roots, "a", "left")
             .select("label", "embedding", F.coalesce("root", "a").alias("_root"),
                     (F.coalesce(F.col("_links"), F.lit(0)) + F.col("copies") - 1).alias("_links")))
    component = F.coalesce(F.col("_root"), F.col("vec_id"))
    return (vectors.join(about, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce(F.col("_links"), F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

"""Exact duplicates by an extendible-hash index in shared storage.

Texts are indexed by a 64-bit key. A directory over key prefixes starts with one
bucket for all keys and doubles while a bucket is overfull, so only full buckets
are split. The task that owns a bucket reads its texts in order of their keys.
Texts with equal keys form a chain, and bytes decide which of them are equal.

Splitting cannot part the copies of one text. A prefix that stays overfull gets
several pages; each is chained by itself, and then the pages' distinct texts meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored

# White space that does not count when texts are compared.
BLANKS = b" \t\n\x0b\x0c\r"
BUCKET_BYTES = 4 << 20
# The directory has at most 2**16 prefixes, whatever the size of the corpus; beyond that, buckets grow.
DIRECTORY_BITS = 16
# What a text weighs besides its bytes, so that short ones fill buckets too.
ROW_BYTES = 64
# Texts that one output batch of the index holds.
BATCH_BYTES = 8 << 20


def text_key(digest: bytes) -> int:
    """The index key of a text, from its SHA-256 digest."""
    return int.from_bytes(digest[:8], "big", signed=True)


def directory(prefix_bytes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, pages) of every key prefix, given the bytes under each; their number is a power of two.

    A bucket is named by its first prefix. A single prefix above ``capacity`` has several pages.
    """
    depth, bits = np.zeros(len(prefix_bytes), np.int64), len(prefix_bytes).bit_length() - 1
    for d in range(bits):
        overfull = prefix_bytes.reshape(1 << d, -1).sum(1) > capacity
        depth += np.repeat(overfull, 1 << (bits - d))
    pages = np.where(depth == bits, np.maximum(1, -(-prefix_bytes // capacity)), 1)
    return np.arange(len(prefix_bytes)) >> (bits - depth) << (bits - depth), pages


def _normalised(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        kept = [t.encode().translate(None, BLANKS) for t in texts]
        digests = [hashlib.sha256(t) for t in kept]
        columns = {"doc_id": batch.column("doc_id"), "chars": pa.array(map(len, texts), pa.int64()),
                   "key": pa.array([text_key(d.digest()) for d in digests], pa.int64())}
        if with_text:
            columns["text"] = pa.array(kept, pa.binary())
        else:
            columns["bytes"] = pa.array(map(len, kept), pa.int64())
            columns["text_sha256"] = pa.array([d.hexdigest() for d in digests])
        yield pa.RecordBatch.from_pydict(columns)


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of every (key, page), from rows in that order.

    It names the text's longest original, the smallest doc_id among equals, and the number of copies.
    """
    schema = pa.schema([("key", pa.int64()), ("page", pa.int64()), ("text_sha256", pa.string()), ("text", pa.binary()),
                        ("chars", pa.int64()), ("doc_id", pa.int64()), ("copies", pa.int64())])
    done: list[tuple] = []
    size = 0
    current, chain = None, []

    def close():
        for text, (chars, _, doc_id), copies, paged in chain:
            done.append((*current, hashlib.sha256(text).hexdigest(), text if paged else None, -chars, doc_id, copies))

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    names = ("key", "page", "paged", "text", "chars", "doc_id", "copies")
    for batch in batches:
        for key, page, paged, text, chars, doc_id, copies in zip(*(batch.column(c).to_pylist() for c in names)):
            if current != (key, page):
                close()
                size += sum(ROW_BYTES + len(entry[0]) * entry[3] for entry in chain)
                if size > BATCH_BYTES:
                    yield batch_of(done)
                    done, size = [], 0
                current, chain = (key, page), []
            rank = (-chars, doc_id is None, doc_id)
            for entry in chain:
                if entry[0] == text:
                    entry[1] = min(entry[1], rank)
                    entry[2] += copies
                    break
            else:
                chain.append([text, rank, copies, paged])
    close()
    if done:
        yield batch_of(done)


def _chained(rows: DataFrame, *owner: str) -> DataFrame:
    """The distinct texts of rows, found by the tasks that own their buckets."""
    return stored(rows.repartition(*owner).sortWithinPartitions("key", "page")
                  .select("key", "page", "paged", "text", "chars", "doc_id", "copies")
                  .mapInArrow(_chains, "key long, page long, text_sha256 string, text binary, chars long, doc_id long, "
                                       "copies long"))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they have the same characters besides white space; a
    null text is empty. Of equal ones, the longest original stays, then the
    smallest doc_id (null last). ``text_sha256`` is the digest of the text without
    white space. Repeated rows count as documents of their own, but share their
    doc_id and so ``kept``. An empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = stored(texts.mapInArrow(lambda batches: _normalised(batches, False),
                                     "doc_id long, chars long, key long, bytes long, text_sha256 string"))
    prefix = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS)
    under = prints.groupBy(prefix.alias("prefix")).agg(F.sum(F.col("bytes") + ROW_BYTES).alias("bytes")).toPandas()
    prefix_bytes = np.zeros(1 << DIRECTORY_BITS, np.int64)
    prefix_bytes[under["prefix"]] = under["bytes"]
    buckets, pages = directory(prefix_bytes, max(BUCKET_BYTES, int(prefix_bytes.sum()) >> DIRECTORY_BITS))
    used = [(int(p), int(buckets[p]), int(pages[p])) for p in under["prefix"]]
    placing = documents.sparkSession.createDataFrame(used, "prefix long, bucket long, pages long")

    def place(rows: DataFrame) -> DataFrame:
        page: Column = F.pmod(F.xxhash64("doc_id", "chars"), F.col("pages"))
        return (rows.withColumn("prefix", prefix).join(F.broadcast(placing), "prefix")
                .withColumn("page", page).withColumn("paged", F.col("pages") > 1))

    originals = place(texts.mapInArrow(lambda batches: _normalised(batches, True),
                                       "doc_id long, chars long, key long, text binary"))
    index = _chained(originals.withColumn("copies", F.lit(1).cast("long")), "bucket", "page")
    found = index.select("key", "page", "text_sha256", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    if pages.max() > 1:
        paged = index.where("text IS NOT NULL")
        whole = _chained(paged.withColumn("page", F.lit(0).cast("long")).withColumn("paged", F.lit(False)), "key")
        found = found.join(paged.select("key", "page", "text_sha256"), ["key", "page", "text_sha256"], "left_anti").unionByName(
            paged.select("key", "page", "text_sha256").join(
                whole.select("key", "text_sha256", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size")),
                ["key", "text_sha256"]))
    return (place(prints).join(found, ["key", "page", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

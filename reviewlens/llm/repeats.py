"""Removing passages that occur more than once, with a distributed suffix array.

A passage is repeated when a string of WIDTH bytes also starts somewhere else.
Sorting the suffix at every byte would move hundreds of times the corpus, so the
array is built in two rounds over suffixes that stand for many:

1. Every window of WIDTH bytes is anchored at its substring of LEAD bytes with the
   smallest hash. Neighbouring windows mostly share their anchor and form a run.
   A run's suffix has two tokens: its anchor, and the run's whole text. Equal
   strings have equal anchors, so a run whose anchor is unique is unique, and one
   whose text occurs elsewhere is repeated as a whole.
2. Only runs in between, at the edges of repeated passages, are undecided. Each of
   their windows enters a second array as a suffix of its own, and so do those of
   one run for every repeated text with the same anchor, as their counterparts.

Suffixes are range-partitioned by tokens with sampled splitters, sorted inside
buckets by multikey quicksort, and compared with their neighbours, across bucket
boundaries too.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.decontamination import union_spans
from reviewlens.llm.groups import by_task
from reviewlens.llm.hashing import SubstringHashes, mix, seeded
from reviewlens.llm.storage import stored

WIDTH = 400
# Share of WIDTH that an anchor takes: longer anchors leave fewer windows undecided but make more runs.
LEAD_SHARE = 0.75
# Text whose suffixes share a bucket.
BUCKET_BYTES = 4 << 20
# Buckets have splitters that every task holds, so their number has a limit; beyond it, buckets grow.
MAX_BUCKETS = 1 << 16
# Documents sampled for the splitters, and suffixes kept of them, per bucket.
SAMPLE_PER_BUCKET = 20
SAMPLE_SUFFIXES = 64
# Suffixes that a task gathers before it deals them to buckets.
GATHER = 400_000

# What tokens tell about a suffix.
UNDECIDED = 1    # another one has the same first token
REPEATED = 2     # another one has the same tokens
COUNTERPART = 3  # repeated, and stands for its kind in the second round

MARKS = ("doc_id", "first", "count", "level", "edge", "token_a", "token_b")


@dataclass
class Suffixes:
    """Suffixes by column: two tokens, and the place they stand for (document, first window, windows)."""

    token_a: np.ndarray
    token_b: np.ndarray
    doc_id: np.ndarray
    first: np.ndarray
    count: np.ndarray

    TYPES = (np.uint64, np.uint32, np.int64, np.uint32, np.uint32)

    @classmethod
    def joined(cls, parts: list[Suffixes]) -> Suffixes:
        return cls(*(np.concatenate([p.columns()[k] for p in parts]) for k in range(5)))

    def columns(self) -> tuple[np.ndarray, ...]:
        return self.token_a, self.token_b, self.doc_id, self.first, self.count

    def pack(self) -> bytes:
        return b"".join(np.ascontiguousarray(c, t).tobytes() for c, t in zip(self.columns(), self.TYPES))

    @classmethod
    def unpack(cls, data: bytes) -> Suffixes:
        n, at, columns = len(data) // sum(np.dtype(t).itemsize for t in cls.TYPES), 0, []
        for t in cls.TYPES:
            columns.append(np.frombuffer(data, t, n, at))
            at += n * np.dtype(t).itemsize
        return cls(*columns)

    def take(self, which: np.ndarray) -> Suffixes:
        return Suffixes(*(c[which] for c in self.columns()))


def anchored_runs(text: bytes, doc_id: int, width: int) -> Suffixes | None:
    """The runs of one text; None when it is shorter than a window."""
    windows = len(text) - width + 1
    if windows <= 0:
        return None
    lead = max(1, int(width * LEAD_SHARE))
    span = width - lead + 1
    hashes = SubstringHashes(np.frombuffer(text, np.uint8))
    leads = hashes.windows(lead)
    # Half the hash, then the position: the smallest of a window is its leftmost smallest hash.
    low = np.uint64(0xFFFFFFFF)
    keys = (leads & ~low) | np.arange(len(leads), dtype=np.uint64)
    blocks = np.concatenate([keys, np.full(-len(keys) % span, ~np.uint64(0))]).reshape(-1, span)
    # The minimum of a window is that of a block's tail and the next block's head.
    heads = np.minimum.accumulate(blocks, 1).ravel()
    tails = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    anchor = (np.minimum(tails[:windows], heads[span - 1:span - 1 + windows]) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    end = np.append(first[1:], windows)
    return Suffixes(leads[anchor[first]], hashes.of(first, end - 1 + width) >> np.uint64(32),
                    np.full(len(first), doc_id), first, end - first)


def single_windows(text: bytes, doc_id: int, firsts: np.ndarray, counts: np.ndarray, width: int) -> Suffixes:
    """The windows of the given runs, each as a suffix of its own."""
    at = np.repeat(firsts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    hashes = SubstringHashes(np.frombuffer(text, np.uint8))
    return Suffixes(hashes.of(at, at + width), hashes.of(at + width // 2, at + width) >> np.uint64(32),
                    np.full(len(at), doc_id), at, np.ones(len(at), np.int64))


@dataclass
class Splitters:
    """Sorted token pairs that bound the buckets. A pair that is frequent occurs several times."""

    token_a: np.ndarray
    token_b: np.ndarray

    @classmethod
    def sampled(cls, token_a: np.ndarray, token_b: np.ndarray, buckets: int) -> Splitters:
        order = multikey_quicksort(token_a, token_b)
        at = order[(np.arange(1, buckets) * len(order)) // buckets] if len(order) else order
        return cls(token_a[at], token_b[at])

    def bucket(self, s: Suffixes) -> np.ndarray:
        """Bucket of each suffix; copies of a frequent pair are spread over all buckets that it bounds."""
        low, high = np.searchsorted(self.token_a, s.token_a), np.searchsorted(self.token_a, s.token_a, "right")
        found = low.copy()
        tied = np.flatnonzero(low < high)
        for start in np.unique(low[tied]):
            rows = tied[low[tied] == start]
            among = self.token_b[start:high[rows[0]]]
            left = np.searchsorted(among, s.token_b[rows])
            right = np.searchsorted(among, s.token_b[rows], "right")
            place = mix(s.doc_id[rows].astype(np.uint64) * np.uint64(1 << 32) + s.first[rows].astype(np.uint64))
            found[rows] = start + left + (place % (right - left + 1).astype(np.uint64)).astype(np.int64)
        return found


def multikey_quicksort(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Order by the first token; only suffixes that tie there are sorted by the second."""
    order = np.argsort(first)
    new = np.ones(len(order), bool)
    new[1:] = first[order[1:]] != first[order[:-1]]
    run = np.cumsum(new)
    tied = np.flatnonzero(~new | ~np.append(new[1:], True))
    inside = order[tied]
    order[tied] = inside[np.lexsort((second[inside], run[tied]))]
    return order


def _deal(splitters: Splitters, suffixes: Iterator[Suffixes | None]) -> Iterator[pa.RecordBatch]:
    """Packed suffixes by bucket."""
    def flush(parts):
        rows = Suffixes.joined(parts)
        bucket = splitters.bucket(rows)
        order = np.argsort(bucket, kind="stable")
        starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        packed = [rows.take(part).pack() for part in np.split(order, starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(bucket[order[starts]]), pa.array(packed, pa.binary())],
                                          ["task", "suffixes"])

    parts, size = [], 0
    for part in suffixes:
        if part is not None and len(part.first):
            parts.append(part)
            size += len(part.first)
            if size > GATHER:
                yield flush(parts)
                parts, size = [], 0
    if parts:
        yield flush(parts)


def _tokens(suffixes: Iterator[Suffixes | None]) -> Iterator[pa.RecordBatch]:
    """Tokens of single suffixes, with a number that depends on their place and is otherwise random."""
    for s in suffixes:
        if s is not None:
            draw = mix(mix(s.doc_id.astype(np.uint64)) + s.first.astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(s.token_a.view(np.int64)), pa.array(s.token_b.astype(np.int64)),
                                              pa.array(draw.view(np.int64))], ["token_a", "token_b", "draw"])


def _compare_neighbours(rows: pa.Table) -> list:
    """Suffixes of a bucket that share tokens with a neighbour, with their level, and the bucket's two edges."""
    s = Suffixes.joined([Suffixes.unpack(b) for b in rows["suffixes"].to_pylist()])
    s = s.take(multikey_quicksort(s.token_a, s.token_b))
    same_a = s.token_a[1:] == s.token_a[:-1]
    same = same_a & (s.token_b[1:] == s.token_b[:-1])
    level = np.zeros(len(s.first), np.int64)
    for neighbours in (same_a, same):
        level += np.append(neighbours, False) | np.insert(neighbours, 0, False)
    new_a, new = np.insert(~same_a, 0, True), np.insert(~same, 0, True)
    kinds = np.bincount(np.cumsum(new_a) - 1, new)[np.cumsum(new_a) - 1]
    level[new & (kinds > 1) & (level == REPEATED)] = COUNTERPART
    edge = np.zeros(len(level), np.int64)
    edge[[0, -1]] = 1
    kept = (level > 0) | (edge > 0)
    edge, level, s = edge[kept], level[kept], s.take(kept)
    return [s.doc_id, s.first.astype(np.int64), s.count.astype(np.int64), level, edge,
            np.where(edge, s.token_a.view(np.int64), 0), np.where(edge, s.token_b.astype(np.int64), 0)]


def repeated_suffixes(dealt: DataFrame) -> DataFrame:
    """(doc_id, first, count, level) of suffixes that share tokens with another one.

    Edges of buckets also meet each other: as equal suffixes are contiguous, one
    that goes on beyond its bucket has an edge there with the same tokens.
    """
    marks = stored(by_task(dealt, _compare_neighbours, MARKS))
    edges = marks.where("edge = 1")
    place = F.struct("doc_id", "first")
    both = (edges.groupBy("token_a", "token_b").agg(F.min(place).alias("_low"), F.max(place).alias("_high")))
    either = both.groupBy("token_a").agg((F.min("_low") < F.max("_high")).alias("_same_a"),
                                         (F.count(F.lit(1)) > 1).alias("_mixed"))
    repeated = (F.col("_low") < F.col("_high")) | (F.col("level") >= REPEATED)
    # Another kind with the same first token is at an edge too, or beside this suffix inside its bucket.
    others = F.col("_mixed") | (F.col("level") == UNDECIDED)
    found = (F.when(repeated & others, COUNTERPART).when(repeated, REPEATED)
             .when(F.col("_same_a"), UNDECIDED).otherwise(0).cast("long"))
    across = (edges.join(both, ["token_a", "token_b"]).join(either, "token_a")
              .withColumn("level", F.greatest("level", found)))
    columns = ["doc_id", "first", "count", "level"]
    return marks.where("edge = 0").select(columns).unionByName(across.where("level > 0").select(columns))


def _per_document(marks: DataFrame) -> DataFrame:
    return marks.groupBy("doc_id").agg(F.collect_list(F.struct("first", "count", "level")).alias("marks"))


REMOVAL = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _result_columns(text: bytes, low: np.ndarray, high: np.ndarray, keep_text: bool) -> tuple:
    ends, starts = [*low.tolist(), len(text)], [0, *high.tolist()]
    kept = b"".join(text[a:b] for a, b in zip(starts, ends))
    return len(text), len(text) - len(kept), len(low), hashlib.sha256(kept).hexdigest(), kept if keep_text else None


def _marks_of(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    column = batch.column("marks")
    if not column[i].is_valid:
        none = np.zeros(0, np.int64)
        return none, none, none
    start, end = column.offsets[i].as_py(), column.offsets[i + 1].as_py()
    return tuple(column.values.field(k).to_numpy()[start:end] for k in range(3))


def _apply_runs(width: int, splitters: Splitters, keep_text: bool):
    """Finish documents without undecided runs; pass the others on with their spans and single windows."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "text", "low", "high", "task", "suffixes"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(),
             pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, open_windows = batch.column("doc_id").to_pylist(), [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                text = text or b""
                first, count, level = _marks_of(batch, i)
                sure = level >= REPEATED
                low, high = union_spans(first[sure], (first + count - 1 + width)[sure])
                unsure = ~sure & ~np.isin(first, first[sure])
                single = unsure | (level == COUNTERPART)
                if single.any():
                    open_windows.append(single_windows(text, ids[i], first[single], count[single], width))
                if unsure.any():
                    rows.append((ids[i], *[None] * 5, text, low.tolist(), high.tolist(), None, None))
                else:
                    rows.append((ids[i], *_result_columns(text, low, high, keep_text), *[None] * 5))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            for dealt in _deal(splitters, iter(open_windows)):
                n = dealt.num_rows
                yield pa.RecordBatch.from_arrays([*(pa.nulls(n, t) for t in types[:-2]), *dealt.columns], names)
    return apply


def _apply_windows(width: int, keep_text: bool):
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, (doc_id, text, low, high) in enumerate(
                    zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "low", "high")))):
                first, count, level = _marks_of(batch, i)
                first = first[level >= REPEATED]
                spans = union_spans(np.append(np.array(low, np.int64), first),
                                    np.append(np.array(high, np.int64), first + width))
                rows.append((doc_id, *_result_columns(text, *spans, keep_text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    return apply


def remove_repeats(documents: DataFrame, width: int = WIDTH, keep_text: bool = True) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    Every byte inside a string of ``width`` bytes that also starts elsewhere, in
    the same or another document, is removed; overlapping strings count, and all
    occurrences go. ``kept`` is the UTF-8 text that remains (a cut may split a
    character), null without ``keep_text``. Null texts are empty. ``doc_id``
    identifies a document.
    """
    texts = documents.select("doc_id", "text")
    rows, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = min(math.ceil(size / BUCKET_BYTES), MAX_BUCKETS) or 1

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes | None]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("text").cast(pa.binary()).to_pylist()):
                yield anchored_runs(text or b"", doc_id, width)

    sample = (texts.sample(min(1.0, SAMPLE_PER_BUCKET * buckets / max(rows, 1)), seed=1)
              .mapInArrow(lambda batches: _tokens(runs(batches)), "token_a long, token_b long, draw long")
              .orderBy("draw", "token_a", "token_b").limit(SAMPLE_SUFFIXES * buckets).select("token_a", "token_b").toArrow())
    splitters = Splitters.sampled(sample["token_a"].to_numpy().view(np.uint64), sample["token_b"].to_numpy().astype(np.uint32), buckets)
    dealt = texts.mapInArrow(lambda batches: _deal(splitters, runs(batches)), "task long, suffixes binary")
    marked = texts.join(_per_document(repeated_suffixes(dealt)), "doc_id", "left")
    # Single windows have evenly spread tokens, whatever the splitters of runs are.
    even = Splitters(np.sort(seeded(buckets - 1, 13)), np.zeros(buckets - 1, np.uint32))
    first_round = stored(marked.mapInArrow(
        _apply_runs(width, even, keep_text),
        f"{REMOVAL}, text binary, low array<long>, high array<long>, task long, suffixes binary"))
    windows = repeated_suffixes(first_round.where("suffixes is not null").select("task", "suffixes"))
    unfinished = (first_round.where("text is not null").select("doc_id", "text", "low", "high")
                  .join(_per_document(windows), "doc_id", "left").mapInArrow(_apply_windows(width, keep_text), REMOVAL))
    finished = first_round.where("n_bytes is not null").select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256",
                                                               "kept")
    return finished.unionByName(unfinished)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of all documents without repeated passages of 400 bytes, as digests."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep_text=False).drop("kept")

"""Scoring texts with a smoothed n-gram model run as a backoff automaton.

Every word sequence of the training texts, up to ORDER words long, is part of
the model, so it grows with the corpus. A known history is a state. It has an arc
for each word that followed it, and a failure arc to the next shorter history.
One left-to-right walk over a text carries the state and adds up log-probabilities.

The automaton is never in one place. Texts are handled in blocks, and a block only
needs the counts of n-grams that it holds itself:

1. Each block counts its n-grams, and deals them to buckets by hash.
2. A bucket adds up the counts of all blocks, and returns the sums of those
   n-grams that several blocks share. All others a block knows already.
3. Each block builds the states and arcs that its texts can reach, and walks them.

N-grams travel as sorted hashes. Words have 64 bits. Longer n-grams have 40 bits
besides those that their bucket implies, so about one in a million shares a count
with another one, at any size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.groups import by_task
from reviewlens.llm.hashing import SPACED, seeded, split_words, text_chunks, word_windows
from reviewlens.llm.storage import stored

ORDER = 3
SMOOTHING = 0.1
# How many observations the next shorter history is worth.
PRIOR = 5.0
FOLDS = 10
END = seeded(1, 404)
# Text of one block, and text whose n-grams share a bucket.
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20

HASH_BITS = 40


def held_out(doc_id: Column, folds: int = FOLDS) -> Column:
    """Whether a document is kept out of training."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def pack(values: np.ndarray) -> bytes:
    """Integers, compressed by byte position: what small numbers leave empty takes no room."""
    return zstandard.compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    """The inverse of ``pack``."""
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One compressed row for about BLOCK_BYTES of texts, or for a single text that is longer."""
    def packed(parts):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for part in parts:
                stream.write_batch(part)
        return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["texts"])

    parts, size = [], 0
    for batch in batches:
        for row, texts in text_chunks(batch):
            parts.append(batch.slice(row, len(texts)))
            size += sum(map(len, texts))
            if size > BLOCK_BYTES:
                yield packed(parts)
                parts, size = [], 0
    if parts:
        yield packed(parts)


class Block:
    """The n-grams of a block's texts. Tokens are the words of each text, then its end."""

    def __init__(self, packed: bytes, buckets: int) -> None:
        self.doc_ids: list[int | None] = []
        keys, training, lengths = [], [], []
        for batch in pa.ipc.open_stream(packed):
            self.doc_ids += batch.column("doc_id").to_pylist()
            known = batch.column("training").to_numpy(zero_copy_only=False)
            for row, texts in text_chunks(batch):
                words = split_words(texts, SPACED)
                tokens = np.insert(words.hashes, words.first[1:], END[0])
                lengths.append(np.diff(words.first) + 1)
                training.append(np.repeat(known[row:row + len(texts)], lengths[-1]))
                keys.append(self._keys(tokens, lengths[-1], buckets))
        self.lengths = np.concatenate(lengths)
        self._training = np.concatenate(training)
        self._all = np.concatenate(keys, 1)

    @staticmethod
    def _keys(tokens: np.ndarray, lengths: np.ndarray, buckets: int) -> np.ndarray:
        """For each order, the hash of the n-gram that ends at each token; 0 where the text has too few before."""
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        unused = np.uint64(max(0, 64 - HASH_BITS - buckets.bit_length()))
        keys = np.zeros((ORDER, len(tokens)), np.uint64)
        keys[0] = tokens
        for k in range(1, ORDER):
            keys[k, k:] = word_windows(tokens, k + 1) >> unused << unused
            keys[k, place < k] = 0
        return keys

    def count(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct hashes of order k, their counts in training texts, and where each token finds its own."""
        distinct, where = np.unique(self._all[k], return_inverse=True)
        return distinct, np.bincount(where, self._training, len(distinct)).astype(np.uint64), where


def _count_blocks(buckets: int):
    """Each block's n-grams by order and bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch.column("block").to_pylist(), batch.column("texts")):
                block = Block(packed.as_py(), buckets)
                for k in range(ORDER):
                    keys, counts, _ = block.count(k)
                    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                    start = np.flatnonzero(np.diff(bucket, prepend=-1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(k * buckets + bucket[start]), pa.array(np.full(len(start), number)),
                         pa.array([pack(np.diff(part, prepend=np.uint64(0))) for part in np.split(keys, start[1:])]),
                         pa.array([pack(part) for part in np.split(counts, start[1:])])],
                        ["task", "block", "grams", "counts"])
    return count


def _add_up(buckets: int):
    def add(rows: pa.Table) -> list:
        """Sums of a bucket's n-grams, in each block's own order (0: no other block has it), and its number of words."""
        task = rows["task"][0].as_py()
        parts = [np.cumsum(unpack(b), dtype=np.uint64) for b in rows["grams"].to_pylist()]
        counts = np.concatenate([unpack(b) for b in rows["counts"].to_pylist()])
        distinct, where, blocks = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        sums = np.bincount(where, counts, len(distinct)).astype(np.int64)
        words = sums[sums > 0] if task < buckets else sums[:0]
        shared = np.where(blocks > 1, sums, 0)[where]
        found = [(None, task, None, len(words), int(words.sum()))]
        found += [(block, task, pack(part), None, None) for block, part in
                  zip(rows["block"].to_pylist(), np.split(shared, np.cumsum([len(p) for p in parts])[:-1]))]
        return list(zip(*found))
    return add


@dataclass
class Automaton:
    """States and arcs of a block, numbered like its n-grams, shorter ones first.

    An n-gram is the arc that its last word takes from the state of the words
    before. Unless it has the full order, it is also the state that the arc leads
    to. The last number is the start state, which has no history.
    """

    known: memoryview     # whether the arc exists; unknown words have one from the start state only
    arcs: memoryview      # log10 probability of the arc
    failures: memoryview  # what it costs to leave the state for the next shorter history
    shorter: memoryview   # that state

    def walk(self, endings: Iterable[tuple[int, ...]]) -> float:
        """log10 probability of a text, in one pass from left to right.

        ``endings`` has the n-grams of each order that end at each token.
        """
        known, arcs, failures, shorter = self.known, self.arcs, self.failures, self.shorter
        start = len(known) - 1
        state, length, total = start, 0, 0.0
        for ending in endings:
            while length and not known[ending[length]]:
                total += failures[state]
                state = shorter[state]
                length -= 1
            arc = ending[length]
            total += arcs[arc]
            if not known[arc]:
                state = start
            elif length < ORDER - 1:
                state, length = arc, length + 1
            else:
                state = shorter[arc]
        return total


def build_automaton(counts: list[np.ndarray], where: list[np.ndarray], mass: float) -> Automaton:
    """The automaton of the n-grams with these counts, each order's found at the tokens by ``where``."""
    sizes = [len(c) for c in counts]
    first = np.cumsum([0, *sizes])
    p = (counts[0] + SMOOTHING) / mass
    chances, shorter = [p], [np.full(sizes[0], first[-1])]
    for k in range(1, ORDER):
        # Any place of an n-gram tells which n-grams it has inside.
        place = np.zeros(sizes[k], np.int64)
        place[where[k]] = np.arange(len(where[k]))
        inner, history = where[k - 1][place], where[k - 1][place - 1]
        p = (counts[k] + PRIOR * p[inner]) / (counts[k - 1][history] + PRIOR)
        chances.append(p)
        shorter.append(first[k - 1] + inner)
    count = np.concatenate(counts)
    return Automaton(memoryview(np.append(count > 0, True).view(np.uint8)), memoryview(np.log10(np.concatenate(chances))),
                     memoryview(np.log10(PRIOR / (count + PRIOR))), memoryview(np.concatenate(shorter)))


def _score_block(buckets: int, total: int, distinct: int):
    """Scores of a block's texts, given the number of all training tokens and of distinct ones."""
    mass = total + SMOOTHING * (distinct + 1)

    def score(rows: pa.Table) -> list:
        block = Block(rows["texts"].drop_null()[0].as_py(), buckets)
        sums = rows.filter(pc.is_valid(rows["sums"])).sort_by("part")
        order = sums["part"].to_numpy() // buckets
        seen, places = [], []
        for k in range(ORDER):
            keys, counts, where = block.count(k)
            everywhere = np.concatenate([unpack(b) for b in sums["sums"].filter(pa.array(order == k)).to_pylist()])
            counts = np.maximum(counts, everywhere).astype(np.int64)
            if k:
                counts[keys == 0] = 0
            seen.append(counts)
            places.append(where)
        automaton = build_automaton(seen, places, mass)
        offsets = np.cumsum([0, *map(len, seen)])
        endings = [where + offset for where, offset in zip(places, offsets)]
        first = np.cumsum(block.lengths) - block.lengths
        scores = [automaton.walk(zip(*(e[a:b].tolist() for e in endings))) for a, b in zip(first, first + block.lengths)]
        base = np.log10((seen[0] + SMOOTHING) / mass)[places[0]]
        return [block.doc_ids, block.lengths, np.add.reduceat((seen[0] > 0).astype(np.int64)[places[0]], first),
                np.add.reduceat(base, first), scores]
    return score


def score_texts(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``base_score`` is the text's log10 probability from word counts alone,
    ``score`` that of the automaton. Null, empty and blank texts are a bare end.
    With nothing to learn from, every token is unknown. Documents without a
    doc_id are scored but not learnt from.
    """
    texts = documents.select("doc_id", F.coalesce(~held_out(F.col("doc_id")), F.lit(False)).alias("training"), "text")
    size = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    blocks = stored(texts.mapInArrow(_pack_blocks, "texts binary").withColumn("block", F.monotonically_increasing_id()))
    grams = blocks.mapInArrow(_count_blocks(buckets), "task long, block long, grams binary, counts binary")
    sums = stored(by_task(grams, _add_up(buckets), ("task", "part", "sums binary", "distinct", "total")))
    distinct, total = sums.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("distinct", "total"))).first()
    together = (blocks.select(F.col("block").alias("task"), "texts")
                .unionByName(sums.where("sums IS NOT NULL").select("task", "part", "sums"), allowMissingColumns=True))
    scores = by_task(together, _score_block(buckets, total, distinct),
                     ("doc_id", "n_tokens", "n_known", "base_score double", "score double"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))

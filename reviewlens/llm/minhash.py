"""Near-duplicate documents by SuperMinHash signatures.

Every word shingle draws ranks for all signature positions from one permutation
of its own. The ranks of a shingle are therefore correlated, which makes the
estimate of the Jaccard similarity less noisy than independent hashes do, and a
signature is complete as soon as no later rank can be smaller than what it holds.

Signatures are cut into bands. Documents that share a band and have similar
signatures form families; inside a family, full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.groups import connect, link_groups, link_members
from reviewlens.llm.hashing import SPACED, Words, mix, seeded, split_words, text_chunks, word_windows
from reviewlens.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# At a similarity of 0.8, a pair misses all 25 bands of 5 in one case of 20,000.
BANDS, BAND_ROWS = 25, 5
SIGNATURE = BANDS * BAND_ROWS
# Signatures may fall short of the wanted similarity by this much (over four standard deviations).
TOLERANCE = 0.15
BLOCK_ROWS = 2048
# Full sets are larger than signatures, so their blocks are bounded by shingles too.
BLOCK_SHINGLES = 2_000_000
# Shingles whose permutations are held at once.
SLICE = 50_000

_LEVELS = seeded(2 * SIGNATURE, 9)


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Sorted distinct shingles of every text; fewer words than ``width`` are one shingle."""
    windows = word_windows(words.hashes, width)
    bounds = zip(words.first.tolist(), words.first[1:].tolist())
    return [np.unique(windows[a:b - width + 1]) if b - a >= width else
            word_windows(words.hashes[a:b], b - a)[:b - a] for a, b in bounds]


def super_min_hash(elements: np.ndarray) -> np.ndarray:
    """Signature of one set of 64-bit elements."""
    return super_min_hashes(elements, np.zeros(len(elements), np.int64), 1)[0]


def super_min_hashes(elements: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Signatures of ``n`` sets of 64-bit elements, as rows: the smallest rank at every position.

    ``owner`` has the number of each element's set. Sets are signed together, as
    most of them are too small for arrays of their own.
    """
    signatures = np.full((n, SIGNATURE), float(SIGNATURE + 1))
    for start in range(0, len(elements), SLICE):
        part, sets = elements[start:start + SLICE], owner[start:start + SLICE]
        signed = signatures[sets[0]:sets[-1] + 1]
        ranks, sets = signed.reshape(-1), sets - sets[0]
        rows = np.arange(len(part))
        order = np.tile(np.arange(SIGNATURE, dtype=np.uint8), (len(part), 1))
        for level in range(SIGNATURE):
            # Ranks of this level and later ones change nothing in sets that have smaller ones everywhere.
            rows = rows[(signed.max(1) > level)[sets[rows]]]
            if not len(rows):
                break
            draw = mix(part[rows] + _LEVELS[2 * level])
            pick = level + (draw % np.uint64(SIGNATURE - level)).astype(np.int64)
            position = sets[rows] * SIGNATURE + order[rows, pick]
            order[rows, pick] = order[rows, level]
            lower = ranks[position] > level
            rank = level + (mix(draw[lower] + _LEVELS[2 * level + 1]) >> np.uint64(11)) * 2.0**-53
            np.minimum.at(ranks, position[lower], rank)
    return signatures


def _sign(width: int):
    bands_of = seeded(BANDS, 5)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, texts in text_chunks(batch):
                sets = shingle_sets(split_words(texts, SPACED), width)
                sizes = np.array([len(s) for s in sets])
                elements, ends = np.concatenate(sets), np.cumsum(sizes)

                def sums(values):
                    total = np.append(np.uint64(0), np.cumsum(values))
                    return pa.array((total[ends] - total[ends - sizes]).view(np.int64))

                owner = np.repeat(np.arange(len(sets)), sizes)
                bits = mix(super_min_hashes(elements, owner, len(sets)).view(np.uint64))
                keys = word_windows(bits.ravel(), BAND_ROWS)[::BAND_ROWS].reshape(-1, BANDS)
                bands = mix(keys ^ bands_of).view(np.int64)
                signatures = (bits >> np.uint64(48)).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(texts)), pa.array(sizes, pa.int64()), sums(mix(elements)),
                     sums(mix(elements ^ bands_of[0])),
                     pa.array([b if n else [] for b, n in zip(bands, sizes)], pa.list_(pa.int64())),
                     pa.array([s.tobytes() if n else b"" for s, n in zip(signatures, sizes)], pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])
    return sign


def _similar_signatures(percent: int):
    least = (percent / 100 - TOLERANCE) * SIGNATURE

    def work(rows: pa.Table) -> list:
        rows = rows.sort_by("doc_id")
        ids = rows["doc_id"].to_pylist()
        table = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(len(ids), SIGNATURE)
        links = link_members(len(ids), lambda i, rest: (table[rest] == table[i]).sum(1) >= least)
        return list(zip(*((ids[i], ids[j]) for i, j in links)))
    return work


def _similar_sets(percent: int):
    def work(rows: pa.Table) -> list:
        rows = rows.sort_by("doc_id")
        ids = rows["doc_id"].to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        # Postings: for every shingle of the task, the members that have it.
        number, where = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(where, kind="stable")]
        counts = np.bincount(where, minlength=len(number))
        start = np.cumsum(counts) - counts
        own = np.split(where, np.cumsum(sizes)[:-1])

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            n = counts[own[i]]
            at = np.repeat(start[own[i]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            common = np.bincount(owner[at], minlength=len(sets))[rest]
            return 100 * common >= percent * (sizes[i] + sizes[rest] - common)
        return list(zip(*((ids[i], ids[j]) for i, j in link_members(len(ids), linked))))
    return work


def _shingle_sets(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tasks = batch.column("doc_id"), batch.column("task")
            for row, texts in text_chunks(batch):
                sets = [s.tobytes() for s in shingle_sets(split_words(texts, SPACED), width)]
                yield pa.RecordBatch.from_arrays([ids.slice(row, len(sets)), tasks.slice(row, len(sets)),
                                                  pa.array(sets, pa.binary())], ["doc_id", "task", "shingles"])
    return read


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when the Jaccard similarity of their shingle sets is at
    least ``similarity_percent``; ``component_id`` is the smallest doc_id that can
    be reached over links, and ``kept`` marks it. Null, empty and blank texts
    have no shingles and are linked with nothing. ``doc_id`` identifies a document.
    """
    texts = documents.select("doc_id", "text")
    signed = stored(texts.mapInArrow(_sign(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, "
                                                           "bands array<long>, signature binary"))
    # Documents with equal sets are one member from here on, so exact copies cost nothing.
    classes = stored(signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                     .agg(F.min("doc_id").alias("first_id")))
    members = signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    bands = members.select("doc_id", F.explode("bands").alias("band"))
    alike = link_groups(bands, "band", members.select("doc_id", "signature"), _similar_signatures(similarity_percent),
                        BLOCK_ROWS)
    families = stored(connect(alike).select(F.col("node").alias("doc_id"), F.col("root").alias("family")))
    links = link_groups(families.join(members.select("doc_id", "n_shingles"), "doc_id"), "family",
                        texts.join(families.select("doc_id"), "doc_id", "left_semi"), _similar_sets(similarity_percent),
                        BLOCK_ROWS, "n_shingles", BLOCK_SHINGLES,
                        lambda rows: rows.mapInArrow(_shingle_sets(shingle_words), "doc_id long, task long, shingles binary"))
    roots = connect(links).select(F.col("node").alias("first_id"), "root")
    joined = classes.join(roots, "first_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("root", "first_id").alias("_root"))
    component = F.coalesce(F.col("_root"), F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(joined, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents over shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)

"""Removing documents that contain benchmark text, with suffix arrays of the corpus.

Every shard of documents gets a suffix array: its word positions in the order of
the words that follow them. Each suffix of a benchmark item is binary-searched in
it, which gives the range of places that go on like the suffix for a whole window
of words (13, or the whole item when it is shorter). From there on, matches are
followed word by word to their end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.hashing import ALPHANUMERIC, split_words, text_chunks, word_windows
from reviewlens.llm.storage import stored

WINDOW = 13
# A document is contaminated when at least one in so many of its words is hit.
WORDS_PER_HIT = 20
# Benchmark text that one pass over the corpus searches for; larger benchmarks take several passes.
PASS_BYTES = 32 << 20

MATCH_SCHEMA = ("doc_id long, n_words long, firsts array<long>, lasts array<long>, items array<string>, item_firsts array<long>, "
                "found array<string>")

# A shard's array holds only suffixes that begin like some benchmark suffix, as all others can't match.
LEADING_WORDS = 2


@dataclass
class Suffixes:
    """Benchmark suffixes with one window length, by their first words and then by window.

    Suffixes with equal windows have one entry in ``bounds``, which tells where
    their ``places`` in ``words`` begin.
    """

    width: int
    words: np.ndarray    # words of all items; a zero ends each item
    starts: np.ndarray   # first word of each item
    leading: np.ndarray  # sorted distinct hashes of the first words of the suffixes
    groups: np.ndarray   # for each of these, its first window; one more entry closes the last
    bounds: np.ndarray   # for each window, its first place; one more entry closes the last
    places: np.ndarray   # first words of the suffixes

    def owner(self, places: np.ndarray) -> np.ndarray:
        """Number of the item that holds each place."""
        return np.searchsorted(self.starts, places, "right") - 1


def ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    count = high - low
    return np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)


def benchmark_suffixes(items: list[bytes], window: int = WINDOW) -> list[Suffixes]:
    """The suffixes of all item texts that have a whole window, grouped by window length. Items without words have none."""
    split = split_words(items, ALPHANUMERIC)
    words = np.insert(split.hashes, split.first[1:], 0)
    starts = split.first[:-1] + np.arange(len(items))
    lengths = np.diff(split.first)
    found = []
    for width in np.unique(np.minimum(lengths, window)[lengths > 0]):
        own = np.flatnonzero(np.minimum(lengths, window) == width)
        places = ranges(starts[own], starts[own] + lengths[own] - width + 1)
        leading, windows = (word_windows(words, w)[places] for w in (min(width, LEADING_WORDS), width))
        order = np.lexsort((places, windows, leading))
        places, leading, windows = places[order], leading[order], windows[order]
        new_group = np.append(True, leading[1:] != leading[:-1])
        new_window = new_group | np.append(True, windows[1:] != windows[:-1])
        bounds = np.flatnonzero(new_window)
        groups = np.searchsorted(bounds, np.flatnonzero(new_group))
        found.append(Suffixes(int(width), words, starts, leading[new_group], np.append(groups, len(bounds)),
                              np.append(bounds, len(places)), places))
    return found


def following(words: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` words from each place on, as strings of bytes that compare like these words."""
    runs = np.lib.stride_tricks.sliding_window_view(words, width)[places].astype(">u8")
    return np.ascontiguousarray(runs).view(f"S{8 * width}").ravel()


def search_shard(words: np.ndarray, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Corpus positions, in order, at which a benchmark window stands, and the number of that window.

    Builds the shard's suffix array and finds each benchmark suffix in it by two
    binary searches, which bound the range of corpus suffixes that begin like it.
    """
    nothing = np.zeros(0, np.int64)
    n = len(words) - suffixes.width + 1
    if n <= 0:
        return nothing, nothing
    leading = word_windows(words, min(suffixes.width, LEADING_WORDS))[:n]
    group = np.minimum(np.searchsorted(suffixes.leading, leading), len(suffixes.leading) - 1)
    start = np.flatnonzero(suffixes.leading[group] == leading)
    if not len(start):
        return nothing, nothing
    suffix = following(words, start, suffixes.width)
    array = np.argsort(suffix, kind="stable")
    ordered = suffix[array]
    groups = np.unique(group[start])
    asked = ranges(suffixes.groups[groups], suffixes.groups[groups + 1])
    wanted = following(suffixes.words, suffixes.places[suffixes.bounds[asked]], suffixes.width)
    low, high = np.searchsorted(ordered, wanted), np.searchsorted(ordered, wanted, "right")
    window = np.full(len(start), -1)
    window[array[ranges(low, high)]] = np.repeat(asked, high - low)
    return start[window >= 0], window[window >= 0]


def union_spans(firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted disjoint spans covering the given ones; ends are exclusive, touching spans join."""
    order = np.argsort(firsts, kind="stable")
    firsts, lasts = firsts[order], np.maximum.accumulate(lasts[order])
    new = np.ones(len(firsts), bool)
    new[1:] = firsts[1:] > lasts[:-1]
    return firsts[new], lasts[np.append(np.flatnonzero(new)[1:] - 1, len(lasts) - 1)] if len(lasts) else lasts


def longest_matches(words: np.ndarray, end: int, at: np.ndarray, window: np.ndarray,
                    suffixes: Suffixes) -> list[tuple[int, int, int]]:
    """Longest verbatim matches that cover all benchmark windows of a text: first word, end, place in the benchmark.

    The text ends before word ``end``; ``at`` and ``window`` are its part of
    ``search_shard``. From the first window not yet covered, the match goes on
    with all places that still agree, and the first of the last ones is reported.
    """
    found, k = [], 0
    while k < len(at):
        first, last = int(at[k]), int(at[k]) + suffixes.width
        places = suffixes.places[suffixes.bounds[window[k]]:suffixes.bounds[window[k] + 1]]
        while last < end:
            further = places[suffixes.words[places + (last - first)] == words[last]]
            if not len(further):
                break
            places, last = further, last + 1
        found.append((first, last, int(places[0])))
        k = int(np.searchsorted(at, last - suffixes.width + 1))
    return found


def _matches(suffixes: list[Suffixes], names: list[str]):
    names = np.array(names, object)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, texts in text_chunks(batch):
                words = split_words(texts, ALPHANUMERIC)
                matches: list[list[tuple]] = [[] for _ in texts]
                items: list[set] = [set() for _ in texts]
                for kind in suffixes:
                    at, window = search_shard(words.hashes, kind)
                    text = np.searchsorted(words.first, at, "right") - 1
                    inside = at + kind.width <= words.first[text + 1]  # not across two documents
                    at, window, text = at[inside], window[inside], text[inside]
                    for i in np.unique(text):
                        own = slice(*np.searchsorted(text, [i, i + 1]))
                        first, end = words.first[i], words.first[i + 1]
                        for a, b, place in longest_matches(words.hashes, end, at[own], window[own], kind):
                            item = kind.owner(place)
                            matches[i].append((a - first, b - first, names[item], place - kind.starts[item]))
                        for w in np.unique(window[own]):
                            items[i].update(np.unique(kind.owner(kind.places[kind.bounds[w]:kind.bounds[w + 1]])).tolist())
                columns = [[[m[c] for m in sorted(own)] for own in matches] for c in range(4)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(texts)), pa.array(np.diff(words.first), pa.int64()),
                     *(pa.array(c, pa.list_(t)) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.int64()))),
                     pa.array([sorted({names[i] for i in own}) for own in items], pa.list_(pa.string()))],
                    ["doc_id", "n_words", "firsts", "lasts", "items", "item_firsts", "found"])
    return search


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Per document and pass: doc_id, n_words and its longest verbatim matches of at least a window.

    A match has an entry in each of four arrays: its first word and its end
    (``firsts, lasts``), its item, and its first word there (``item_firsts``).
    Together the matches cover every benchmark window of the text. Where several
    items go on equally long, a match names the first; ``found`` has all items
    with a window in the text.
    Items are searched in blocks of about ``pass_bytes``, so memory does not
    depend on the benchmark's size. Null and wordless texts match nothing;
    without a benchmark every document has one row without matches.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce(F.col("text"), F.lit("")).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text") + 64), F.lit(0))).first()[0]
    passes = -(-total // pass_bytes) or 1
    slim = documents.select("doc_id", "text")
    found = None
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k) if passes > 1 else items
        names, bodies = [], []
        for item in block.toLocalIterator():
            names.append(item.item)
            bodies.append(item.text.encode())
        part = slim.mapInArrow(_matches(benchmark_suffixes(bodies, window), names), MATCH_SCHEMA)
        if passes > 1:
            part = stored(part)  # so that only one pass's suffixes are held at a time
        found = part if found is None else found.unionByName(part)
    return found


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document from the spans and items of all passes."""
    for batch in batches:
        hits, counts, digests = [], [], []
        for firsts, lasts, items in zip(*(batch.column(c).to_pylist() for c in ("firsts", "lasts", "found"))):
            low, high = union_spans(np.array(firsts, np.int64), np.array(lasts, np.int64))
            names = sorted(set(items))
            hits.append(int((high - low).sum()))
            counts.append(len(names))
            digests.append(hashlib.sha256(",".join(names).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array(hits, pa.int64()),
             pa.array(counts, pa.int64()), pa.array(digests, pa.string())],
            ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"])


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  words_per_hit: int = WORDS_PER_HIT) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the words inside any occurrence of a benchmark window. A
    document is contaminated when these are at least one in
    ``words_per_hit`` of its words. ``doc_id`` identifies a document.
    """
    matches = benchmark_matches(documents, benchmark, window)
    merged = matches.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("firsts")).alias("firsts"),
        F.flatten(F.collect_list("lasts")).alias("lasts"), F.flatten(F.collect_list("found")).alias("found"))
    summary = merged.mapInArrow(
        _summary, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string")
    hit = (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))
    return summary.withColumn("contaminated", hit)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of all documents."""
    return contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

"""Finding short license notices in texts, misspelt ones included.

A notice of length m with at most k errors, cut into k + 1 pieces, keeps at
least one piece intact. The pieces are searched exactly; only around a piece
that was found does bounded-error matching check the whole notice and report
where it stands and how many edits it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm.hashing import ALPHANUMERIC, text_chunks


@dataclass(frozen=True)
class Notice:
    """Words to look for, the label they give and how many character edits are forgiven."""

    phrase: str
    label: str
    errors: int


# Phrases that give a label when their words stand in the text unchanged.
EXACT_NOTICES = (
    Notice("gnu general public license", "gpl", 0),
    Notice("apache license", "apache", 0),
    Notice("cc by", "cc-by", 0),
    Notice("mit license", "mit", 0),
)
# Misspelt and further notices, reported as labels only.
MORE_NOTICES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 1),
    Notice("mit license", "mit", 1),
    Notice("mozilla public license", "mpl", 2),
    Notice("bsd license", "bsd", 1),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
)

SCAN_SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
               "labels string, score double, matches array<struct<label: string, first_word: long, last_word: long, "
               "edits: int>>")

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if ALPHANUMERIC[b] else 32 for b in range(256))


def pieces(notice: Notice) -> list[tuple[int, str]]:
    """(offset, piece) of the errors + 1 pieces that a notice is cut into."""
    cuts = np.linspace(0, len(notice.phrase), notice.errors + 2).astype(int)
    return [(int(a), notice.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=4)
def _searcher(notices: tuple[Notice, ...]):
    """An automaton over all pieces, and the bounded-error pattern of each notice."""
    automaton, uses = ahocorasick.Automaton(), {}
    for k, notice in enumerate(notices):
        for offset, piece in pieces(notice):
            uses.setdefault(piece, []).append((k, offset))
    for piece, users in uses.items():
        automaton.add_word(piece, (len(piece), tuple(users)))
    automaton.make_automaton()
    patterns = [regex.compile(rf"(?e)(?<![^ ])(?:{regex.escape(n.phrase, literal_spaces=True)}){{e<={n.errors}}}(?![^ ])")
                for n in notices]
    return automaton, patterns


def find_notices(words: str, notices: tuple[Notice, ...]) -> list[tuple[int, int, int, int]]:
    """(notice, start, end, edits) of every notice in lower-cased words joined by single spaces.

    Matches begin and end at word boundaries. Of overlapping places of one
    notice, the one with the fewest edits counts.
    """
    automaton, patterns = _searcher(notices)
    windows: dict[int, list[list[int]]] = {}
    for end, (length, users) in automaton.iter(words):
        for k, offset in users:
            n = notices[k]
            start = end + 1 - length - offset
            low = max(0, start - n.errors)
            high = words.find(" ", min(len(words), start + len(n.phrase) + n.errors))
            high = len(words) if high < 0 else high
            own = windows.setdefault(k, [])
            if own and low <= own[-1][1]:
                own[-1] = [min(low, own[-1][0]), max(high, own[-1][1])]
            else:
                own.append([low, high])
    found = []
    for k, spans in windows.items():
        for low, high in spans:
            for m in patterns[k].finditer(words, low, high):
                found.append((k, m.start(), m.end(), sum(m.fuzzy_counts)))
    return found


def scan_text(text: bytes, exact: tuple[Notice, ...], more: tuple[Notice, ...]) -> tuple:
    """The result columns after doc_id for one UTF-8 text."""
    spaced = text.translate(_FOLD).split()
    words = b" ".join(spaced).decode()
    notices = exact + more
    found = find_notices(words, notices)
    if not found:
        return len(spaced), 0, None, None, "", "", 0.0, []
    edited, places, base, labels, score = {}, [], set(), set(), 0.0
    first = before = 0
    for k, start, end, edits in sorted(found, key=lambda f: (f[1], f[2], f[0])):
        notice = notices[k]
        first += words.count(" ", before, start)
        last, before = first + words.count(" ", start, end), start
        if edits == 0 and k < len(exact):
            places.append(first)
            base.add(notice.label)
        labels.add(notice.label)
        score = max(score, 1 - edits / len(notice.phrase))
        place = (first, last, notice.label)
        edited[place] = min(edits, edited.get(place, edits))
    matches = [{"label": label, "first_word": first, "last_word": last, "edits": edits}
               for (first, last, label), edits in edited.items()]
    return (len(spaced), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, matches)


def scan_licenses(documents: DataFrame, exact: tuple[Notice, ...] = EXACT_NOTICES,
                  more: tuple[Notice, ...] = MORE_NOTICES) -> DataFrame:
    """One row per document with its license notices.

    ``n_base, first_word, last_word, base_labels`` describe places where an
    exact notice stands unchanged; ``labels``, ``score`` (1 less the share of
    edited characters of the best match) and ``matches`` also count notices with
    edits. Words are runs of letters, digits and non-ASCII characters. A null or
    wordless text has no matches; an empty table gives no rows.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(),
                 pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                     ("edits", pa.int32())]))]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"]
        for batch in batches:
            rows = [scan_text(text, exact, more) for _, texts in text_chunks(batch) for text in texts]
            columns = list(zip(*rows)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", *names])
    return documents.select("doc_id", "text").mapInArrow(scan, SCAN_SCHEMA)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of all documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))

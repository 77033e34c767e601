"""Vectorised hashing of bytes, words and word windows with numpy.

A buffer's prefix sums of ``code[byte] * B**i`` (modulo 2**64) give the hash of
any substring in constant time, so whole texts are hashed without a Python
loop over words or characters. All constants come from one mixing rule, which
makes hashes equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Buffers of joined texts are cut near this many bytes, which keeps the arrays of one step small.
CHUNK_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit moves about half of the output bits."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeded(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15))


BYTE_CODES = seeded(256, 1)
# The same table with A-Z given the codes of a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


class SubstringHashes:
    """Constant-time 64-bit hashes of the substrings of one buffer."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hash of every window of ``width`` bytes, by start."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)


def byte_class(separators: bytes) -> np.ndarray:
    """Lookup table that is 1 for bytes of words and 0 for the given separators."""
    table = np.ones(256, np.int8)
    table[list(separators)] = 0
    return table


# Words between white space, and words of letters, digits and non-ASCII characters.
SPACED = byte_class(b" \t\n\x0b\x0c\r")
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """Words of several joined texts: byte spans, hashes and, per text, the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # first word of each text; one more entry closes the last

    def of_text(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i]:self.first[i + 1]]


def split_words(texts: list[bytes], table: np.ndarray) -> Words:
    """Words of every text, lower-cased over A-Z before hashing. Words never cross texts."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    change = np.diff(table[data], prepend=np.int8(0))
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    return Words(starts, ends, SubstringHashes(data, FOLDED_CODES).of(starts, ends), np.searchsorted(starts, offsets))


def word_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, by its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for k, factor in enumerate(seeded(width, 77)):
        total += hashes[k:k + n] * (factor | np.uint64(1))
    return mix(total)


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts as UTF-8) for consecutive rows of a batch; a null text is empty.

    Chunks hold about CHUNK_BYTES, or a single text that is longer.
    """
    texts, start, size = [], 0, 0
    for i, text in enumerate(batch.column(column).cast(pa.binary()).to_pylist()):
        text = text or b""
        if texts and size + len(text) > CHUNK_BYTES:
            yield start, texts
            texts, start, size = [], i, 0
        texts.append(text)
        size += len(text)
    if texts:
        yield start, texts

"""Word and shingle hashes of a text, computed on whole byte arrays.

A word's hash is a polynomial over its bytes, read off a prefix array: with
``P[i] = sum(c[j] * B**j for j < i)`` (all arithmetic modulo 2**64), the bytes
``s..e`` hash to ``(P[e] - P[s]) * B**-s``, which does not depend on where the
word stands.  One pass over the bytes therefore hashes every word, with no
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

# Bytes between words: ASCII white space (\x20, \x09-\x0D).
SPACES = b"\t\n\x0b\x0c\r "

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(name: str, n: int) -> np.ndarray:
    """``BASE**i`` ("up") or ``BASE**-i`` ("down") for i < n, kept between calls."""
    known = _powers[name]
    if len(known) < n:
        size = 1 << max(16, (n - 1).bit_length())
        step = np.full(size, BASE if name == "up" else INVERSE, np.uint64)
        step[0] = 1
        known = _powers[name] = np.multiply.accumulate(step)
    return known[:n]


def portions(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose ``text`` has up to ``size`` bytes each; a longer text is a slice of its own."""
    lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    ends, begin = np.cumsum(lengths, dtype=np.int64), 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + size, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(separators: bytes) -> bytes:
    """A translation table: A-Z to a-z, every separator to one space."""
    return bytes(32 if b in separators else b + 32 if 65 <= b <= 90 else b for b in range(256))


SPACED = byte_table(SPACES)


def word_spans(text: str | None, table: bytes = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The translated bytes of a text, and the first and end byte of each word in them."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(table), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 32
    edges = np.flatnonzero(np.diff(inside))
    return data, edges[::2], edges[1::2]


def word_hashes(text: str | None, table: bytes = SPACED) -> np.ndarray:
    """A 64-bit hash for each word of a text, in order; A-Z count as a-z."""
    data, starts, ends = word_spans(text, table)
    if not len(starts):
        return np.zeros(0, np.uint64)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers("up", len(data)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * powers("down", len(data))[starts])


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` consecutive words; none if there are fewer."""
    n = len(words) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + words[k:k + n]
    return mix(total)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's ``width``-word runs; a shorter text is one run, an empty one has none."""
    words = word_hashes(text)
    return np.unique(runs(words, min(width, len(words)))) if len(words) else words

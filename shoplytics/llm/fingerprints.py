"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds the polynomial hash of every prefix, modulo a
prime.  Any two spans can then be compared in constant time, and the longest
common extension from two places is found by binary search.

A fingerprint is a short summary of that array that can be stored and compared without
the text: the whole text's hash, the prefix hashes at lengths that grow by 15%
each (binary search over them gives the shared beginning of two texts), and the
smallest hashes of all ``WINDOW``-byte spans (their overlap estimates how much two texts share
anywhere).  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from shoplytics.llm.words import mix

PRIMES = (2**31 - 1, 2**31 - 19)
BASE = 1_000_003
WINDOW = 24
SKETCH = 64
# Prefix lengths whose hashes a fingerprint keeps, up to the text's length.
MARKS = np.unique((1.15 ** np.arange(230)).astype(np.int64))

_powers: dict[tuple[int, int], np.ndarray] = {}


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """``base**i % prime`` for i < n, kept between calls; each step doubles what is known."""
    known = _powers.get((base, prime), np.ones(1, np.uint64))
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), prime)) % np.uint64(prime)])
    _powers[base, prime] = known
    return known[:n]


class PrefixHashes:
    """Hashes of all prefixes of some bytes, modulo one prime."""

    def __init__(self, data: bytes, prime: int = PRIMES[0]):
        self.size, self.prime = len(data), np.uint64(prime)
        terms = (np.frombuffer(data, np.uint8) + np.uint64(1)) * powers(BASE, prime, len(data)) % self.prime
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % self.prime])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes ``start..end`` of each span, wherever it stands."""
        shift = powers(pow(BASE, -1, int(self.prime)), int(self.prime), self.size + 1)[starts]
        return (self.prefix[ends] + self.prime - self.prefix[starts]) % self.prime * shift % self.prime

    def common_extension(self, at: int, other: PrefixHashes, other_at: int) -> int:
        """How many bytes from ``at`` on equal the other's from ``other_at`` on."""
        low, high = 0, min(self.size - at, other.size - other_at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(np.array([at]), np.array([at + middle])) == \
                    other.spans(np.array([other_at]), np.array([other_at + middle])):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint_of(text: str | None) -> str:
    """The fingerprint of a text; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    first, second = (PrefixHashes(data, prime) for prime in PRIMES)
    marks = first.prefix[MARKS[:np.searchsorted(MARKS, len(data), "right")]]
    starts = np.arange(max(1, len(data) - WINDOW + 1)) if data else np.zeros(0, np.int64)
    spans = (mix(first.spans(starts, np.minimum(starts + WINDOW, len(data)))) >> np.uint64(32)).astype(np.uint32)
    if len(spans) > 8 * SKETCH:
        # Few spans repeat, so the smallest values overall hold enough distinct ones; if not, all are read.
        least = np.unique(np.partition(spans, 4 * SKETCH)[:4 * SKETCH])
        spans = least if len(least) >= SKETCH else spans
    sketch = np.unique(spans)[:SKETCH]
    head = np.array([len(data), int(first.prefix[-1]) << 32 | int(second.prefix[-1])], "<u8")
    return base64.b64encode(head.tobytes() + marks.astype("<u4").tobytes() + sketch.astype("<u4").tobytes()).decode()


def _read(print_: str) -> tuple[int, np.ndarray, np.ndarray]:
    data = base64.b64decode(print_)
    size = int(np.frombuffer(data[:8], "<u8")[0])
    marks = int(np.searchsorted(MARKS, size, "right"))
    rest = np.frombuffer(data[16:], "<u4")
    return size, rest[:marks], rest[marks:]


def likeness_of(one: str, other: str) -> float:
    """How much two texts share, from 0 to 1: their common beginning or their common spans, whichever is more."""
    if one == other:
        return 1.0
    (size_a, marks_a, spans_a), (size_b, marks_b, spans_b) = _read(one), _read(other)
    if not size_a or not size_b:
        return 0.0
    low, high = 0, min(len(marks_a), len(marks_b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if marks_a[middle - 1] == marks_b[middle - 1] else (low, middle - 1)
    beginning = MARKS[low - 1] / max(size_a, size_b) if low else 0.0
    least = np.union1d(spans_a, spans_b)[:SKETCH]
    shared = np.isin(least, spans_a) & np.isin(least, spans_b)
    return float(max(beginning, shared.mean()))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column, as text; a null text counts as empty."""
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py()) for t in texts], pa.string())

    return F.arrow_udf(prints, StringType())(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """How much the texts behind two fingerprint columns share, from 0 to 1; null if either is null."""
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else likeness_of(x, y)
                         for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return F.arrow_udf(compare, DoubleType())(one, other)

"""Passages that repeat themselves: words in a short period, as in "buy now buy now buy now buy now".

A run is a stretch of words in which every word equals the one ``period`` places
before it and which no neighbouring word extends.  All runs of a text are read off
its enhanced suffix array (suffix array, inverse and common prefix lengths):

1. Each common prefix length ``d`` splits an interval of the suffix array in two.
   A suffix ``i`` of the smaller part whose partner ``i + d`` or ``i - d`` is in the
   other part (one look at the inverse array) starts a square, two equal
   neighbours of ``d`` words each, that cannot move on to the right.
2. Such a square is rotated to the left as far as the words agree.  That is the
   whole run, and squares that rotate into the same run are merged.

Always taking the smaller part keeps the looks at n log n for n words, however
often they repeat.  Everything works on whole arrays over many texts at once.
The words of different texts count as different, so texts do not mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

# Words of the texts that are searched together; a longer text is searched alone.
WORDS_AT_ONCE = 200_000

RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
FOUND = StructType().add("runs", ArrayType(RUN)).add("collapsed", StringType())


def _renamed(old: np.ndarray, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names that also order places of equal ``old`` name by ``keys``; and which places ``at`` still share theirs.

    A name is the number of places with a smaller one.
    """
    order = at[np.lexsort((keys, old[at]))]
    place = np.empty(len(old), np.int64)
    place[at] = keys
    fresh = np.ones(len(order), bool)
    fresh[1:] = (old[order[1:]] != old[order[:-1]]) | (place[order[1:]] != place[order[:-1]])
    group = np.ones(len(order), bool)
    group[1:] = old[order[1:]] != old[order[:-1]]
    index = np.arange(len(order))
    first, group_first = np.maximum.accumulate(np.where(fresh, index, 0)), np.maximum.accumulate(np.where(group, index, 0))
    names = old.copy()
    names[order] = old[order] + (first - group_first)
    alone = fresh & np.append(fresh[1:], True)
    return names, order[~alone]


def block_names(words: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: a name for the ``2**k`` words from each place on, equal just for equal words.

    Names rise in the order of the words.  The last array names every place apart: it is
    the inverse suffix array.  ``words`` must end in a word that it holds once.
    """
    names, shared = _renamed(np.zeros(len(words), np.int64), words, np.arange(len(words)))
    levels, width = [names], 1
    while len(shared):
        names, shared = _renamed(names, names[np.minimum(shared + width, len(words) - 1)], shared)
        levels.append(names)
        width *= 2
    return levels


def _common(levels: list[np.ndarray], i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words agree from places ``i`` and ``j`` on, or before them; ``i < j`` if ``back``."""
    i, j, total = i.copy(), j.copy(), np.zeros(len(i), np.int64)
    last = len(levels[0]) - 1
    for k in range(len(levels) - 1, -1, -1):
        step = 1 << k
        if back:
            same = (i >= step) & (levels[k][np.maximum(i - step, 0)] == levels[k][np.maximum(j - step, 0)])
        else:
            same = levels[k][np.minimum(i, last)] == levels[k][np.minimum(j, last)]
        move = np.where(same, step, 0)
        total += move
        i, j = (i - move, j - move) if back else (i + move, j + move)
    return total


def _parts(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary ``p`` of the suffix array, the first place of the part before it and the end of the part after.

    Both parts reach as far as the common prefix stays at least ``lcp[p]``; of equal
    boundaries, the first one splits the interval.
    """
    n = len(lcp)
    least = [lcp]
    while 2 << (len(least) - 1) <= n:
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    before, after = np.arange(n), np.arange(1, n + 1)
    for k in range(len(least) - 1, -1, -1):
        step, low = 1 << k, least[k]
        go = (before >= step) & (low[np.clip(before - step, 0, len(low) - 1)] > lcp)
        before = before - np.where(go, step, 0)
        go = (after + step <= n) & (low[np.minimum(after, len(low) - 1)] >= lcp)
        after = after + np.where(go, step, 0)
    return before - 1, after


def squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that is followed by another word than the one that would continue it."""
    place = levels[-1]
    suffixes = np.empty_like(place)
    suffixes[place] = np.arange(len(place))
    lcp = np.zeros(len(place), np.int64)
    lcp[1:] = _common(levels[:-1], suffixes[:-1], suffixes[1:]) if len(levels) > 1 else 0
    begin, end = _parts(lcp)
    split = np.flatnonzero(lcp > 0)
    begin, end, depth = begin[split], end[split], lcp[split]
    left_smaller = split - begin <= end - split
    low, size = np.where(left_smaller, begin, split), np.minimum(split - begin, end - split)
    other_low, other_end = np.where(left_smaller, split, begin), np.where(left_smaller, end, split)
    starts, periods = [], []
    # Every suffix of the smaller parts, some millions at a time.
    total = np.cumsum(size)
    for a, b in _slices(total, 4_000_000):
        each = np.repeat(np.arange(a, b), size[a:b])
        rank = np.arange(len(each)) - np.repeat(total[a:b] - size[a:b] - (total[a - 1] if a else 0), size[a:b]) + low[each]
        i, d = suffixes[rank], depth[each]
        for partner, start in ((i + d, i), (i - d, i - d)):
            there = place[np.clip(partner, 0, len(place) - 1)]
            met = (partner >= 0) & (partner < len(place)) & (there >= other_low[each]) & (there < other_end[each])
            starts.append(start[met])
            periods.append(d[met])
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(starts), np.concatenate(periods)


def _slices(total: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of a running total that add up to about ``most`` each."""
    a = 0
    while a < len(total):
        b = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + most)))
        yield a, b
        a = b


def runs_of(words: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
    """Rows of start, length and smallest period of every run, by start, then period.

    ``words`` holds a number for each word and ends in one that it holds once.
    """
    levels = block_names(words)
    start, period = squares(levels)
    # A run of enough repeats has the words before the square in common with it.
    kept = start >= (min_repeats - 2) * period
    start, period = start[kept], period[kept]
    back = _common(levels, start, start + period, back=True)
    begin, length = start - back, back + 2 * period
    kept = length >= np.maximum(min_length, min_repeats * period)
    found = np.stack([begin, length, period], 1)[kept]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # Twice the period fits the same stretch of words.
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def search(texts: list[str | None], min_length: int, min_repeats: int) -> list[dict]:
    """The runs of each text, and the text with every run cut down to its first period."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    numbers, ends, known = [], [], 0
    for words in split:
        index = dict(zip(dict.fromkeys(words), range(known, known + len(words))))
        numbers.extend(map(index.__getitem__, words))
        # The end of a text is a word of its own.
        numbers.append(known + len(words))
        known += len(words) + 1
        ends.append(len(numbers))
    found = runs_of(np.array(numbers, np.int64), min_length, min_repeats)
    edges = np.searchsorted(found[:, 0], [0, *ends])
    rows = []
    for words, first, a, b in zip(split, [0, *ends], edges[:-1], edges[1:]):
        own = found[a:b] - [first, 0, 0]
        kept = np.ones(len(words), bool)
        for start, length, period in own.tolist():
            kept[start + period:start + length] = False
        if not kept.all():
            words = [words[k] for k in np.flatnonzero(kept).tolist()]
        rows.append({"runs": [{"start": s, "length": n, "period": p} for s, n, p in own.tolist()],
                     "collapsed": b" ".join(words).decode("utf-8", "surrogatepass")})
    return rows


def _searcher(min_length: int, min_repeats: int):
    kind = pa.struct([("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                      ("collapsed", pa.string())])

    def found(texts: pa.Array) -> pa.Array:
        rows, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text.as_py())
            size += len(waiting[-1] or "") // 5
            if size >= WORDS_AT_ONCE:
                rows += search(waiting, min_length, min_repeats)
                waiting, size = [], 0
        return pa.array(rows + (search(waiting, min_length, min_repeats) if waiting else []), kind)

    return F.arrow_udf(found, FOUND)


def find_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Every document's runs of ``min_length`` words or more that repeat their period ``min_repeats`` times or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Returns one row
    per input row: ``doc_id``, ``runs`` (``start`` as a word number from 0, ``length`` and
    smallest ``period`` in words; by start, then period) and ``collapsed``, the text's words joined
    by one space, without those that a run has after its first period.  Words are what ASCII white
    space separates, compared exactly.  A null or blank text has no runs and collapses to an empty one.
    ``min_repeats`` must be at least 2.  Documents are searched where they are read, without a shuffle.
    """
    return docs.select("doc_id", _searcher(min_length, min_repeats)("text").alias("found")).select("doc_id", "found.*")


def collapse_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """``docs`` with each text that holds runs replaced by its collapsed form; all others stay as they are."""
    found = docs.select(F.struct("*").alias("__row"), _searcher(min_length, min_repeats)("text").alias("__found"))
    return found.select("__row.*", "__found").withColumn(
        "text", F.when(F.size("__found.runs") > 0, F.col("__found.collapsed")).otherwise(F.col("text"))).drop("__found")

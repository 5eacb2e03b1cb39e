"""Scoring texts with a context tree: bytes as binary decisions, every context depth mixed.

A text, its words joined by single spaces, is coded byte by byte, a byte as eight binary decisions.  Each context (the
last 0 to ``DEPTH`` bytes, also those of the word before, and the bits so far) counts how often either
bit followed and estimates the next one by Krichevsky and Trofimov's rule,
(n + 1/2) / (total + 1).  Context-tree weighting mixes the estimates of all depths
by how well each coded the training text.  The share of contexts never seen goes
to the deepest one that was.

Contexts that end in the same two bytes form a tree of their own, so the trees are
weighted in parallel; only the contexts above them, at most 65,536, meet on one machine.
The model is a table: every byte with its context, also those of texts it did not learn from,
and that byte's probability.

Words, for the score by frequency alone, and contexts are counted over the whole corpus and stay in
distributed tables.  Only frequent ones (``HEAD_WORDS`` and ``HEAD_PAIRS`` at most) are sent to all
tasks; the others meet their scores in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.words import portions
from shoplytics.session import written
from shoplytics.sources.tables import read_table

DEPTH = 5
# Contexts of fewer bytes than this are weighted in one place.
SPLIT_DEPTH = 2
HEAD_PAIRS = 2_000_000
HEAD_WORDS = 300_000
# Pairs of a context and a byte that a task weighs at a time.
BLOCK = 50_000
# Bytes of text that a task codes at a time.
STRETCH = 2_000_000
# The token after a text's last word; no word holds a line break.
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """Words of a text, A-Z lower-cased, and the end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def coded_bytes(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte to code, in stretches: its text, and the byte with its ``DEPTH`` predecessors as one number.

    The tokens of a text are joined by spaces, and contexts reach back over them; zeros stand before a text.
    """
    coded = [b" ".join(t) for t in texts]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) + DEPTH
    owners = np.repeat(np.arange(len(coded), dtype=np.int32), sizes)
    coding = np.ones(len(owners), bool)
    coding[((np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)).ravel()] = False
    data = np.frombuffer((b"\0" * DEPTH).join([b"\0" * DEPTH, *coded]), np.uint8)
    for begin in range(0, len(owners), STRETCH):
        part = slice(begin, begin + STRETCH)
        own, at = owners[part], coding[part]
        pairs = np.zeros(len(own), np.int64)
        for back in range(DEPTH, -1, -1):
            pairs <<= 8
            pairs |= data[begin + DEPTH - back:begin + DEPTH - back + len(own)]
        yield own[at], pairs[at]


def _bits(pairs: np.ndarray, depth: int):
    """The eight decisions that code the last byte: each one's bit and its context of ``depth`` bytes and earlier bits."""
    context = (pairs >> 8) & ((1 << 8 * depth) - 1)
    for shift in range(7, -1, -1):
        yield (pairs >> shift) & 1, context << 8 | ((pairs & 255 | 256) >> (shift + 1))


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in portions(batch, STRETCH)):
        held = np.array(part["held"].to_pylist(), np.int64)
        for owner, pairs in coded_bytes([tokens(t.as_py()) for t in part["text"]]):
            found, times = np.unique(pairs << 1 | held[owner], return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": found >> 1, "n": times * (1 - (found & 1)), "places": times})


def count_contexts(docs: DataFrame) -> DataFrame:
    """``pair``, a context and a byte, ``n`` (times in the texts that are not ``held``) and ``places`` (times in all)."""
    return (docs.mapInArrow(_count_contexts, "pair bigint, n bigint, places bigint")
            .groupBy("pair").agg(F.sum("n").alias("n"), F.sum("places").alias("places")))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series from x + 8 on."""
    low = sum(np.log(x + k) for k in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - low


class Level(NamedTuple):
    """The contexts of one depth: sorted numbers, how often a 1 and any bit followed, and each one's place in the level above."""

    ids: np.ndarray
    ones: np.ndarray
    total: np.ndarray
    above: np.ndarray


def _levels(pairs: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The contexts of ``SPLIT_DEPTH`` to ``DEPTH`` bytes of some counted pairs."""
    levels: list[Level] = []
    for depth in range(SPLIT_DEPTH, DEPTH + 1):
        own, place = np.unique(pairs & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        n = np.bincount(place, counts, len(own))
        parts = []
        for bit, ids in _bits(own, depth):
            ids, place = np.unique(ids, return_inverse=True)
            parts.append((ids, np.bincount(place, n * bit, len(ids)), np.bincount(place, n, len(ids))))
        ids, ones, total = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(ids)
        # Without its oldest byte, a context is one of the level above.
        shorter = ids[order] & ((1 << 8 * depth) - 1)
        above = np.searchsorted(levels[-1].ids, shorter) if levels else shorter
        levels.append(Level(ids[order], ones[order], total[order], above))
    return levels


def _weigh(levels: list[Level], below: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """The share of each context's own estimate in its mix, by level, and the first level's log probabilities.

    ``below`` are the summed log probabilities under each context of the last level; without it that level is the deepest.
    """
    shares, mixed = [], np.zeros(0)
    for k in range(len(levels) - 1, -1, -1):
        _, ones, total, above = levels[k]
        alone = log_gamma(ones + 0.5) + log_gamma(total - ones + 0.5) - log_gamma(total + 1.0) - np.log(np.pi)
        mixed = alone if below is None else np.logaddexp(alone, below) + np.log(0.5)
        shares.insert(0, np.ones(len(alone)) if below is None else np.exp(alone + np.log(0.5) - mixed))
        if k:
            below = np.bincount(above, mixed, len(levels[k - 1].ids))
    return shares, mixed


def _predict(levels: list[Level], shares: list[np.ndarray], state: np.ndarray) -> np.ndarray:
    """Go down the levels from ``state``, the one above them, to the last one's.

    A state has three rows: the part of the probability of a 1 that is settled, the share still open,
    and the probability if no longer context was seen.
    """
    for (_, ones, total, above), share in zip(levels, shares):
        settled, rest, known = state[:, above]
        estimate = (ones + 0.5) / (total + 1)
        settled, rest = settled + rest * share * estimate, rest * (1 - share)
        state = np.stack([settled, rest, np.where(total > 0, settled + rest * estimate, known)])
    return state


def _whole_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs, counts and places in blocks that do not part contexts with the same last bytes; rows come sorted by these."""
    held = np.zeros((3, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, [batch[k].to_numpy() for k in ("pair", "n", "places")]], axis=1)
        if held.shape[1] > BLOCK:
            tree = held[0] >> 8 & 0xFFFF
            end = int(np.searchsorted(tree, tree[-1]))
            if end:
                yield tuple(held[:, :end])
                held = held[:, end:]
    if held.shape[1]:
        yield tuple(held)


def _weigh_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of counts and log probabilities for the contexts right above the trees."""
    for pairs, counts, _ in _whole_trees(batches):
        levels = _levels(pairs, counts)
        _, mixed = _weigh(levels)
        ids, place = np.unique(levels[0].above, return_inverse=True)
        yield pa.RecordBatch.from_pydict({"id": ids} | {
            k: np.bincount(place, v) for k, v in (("ones", levels[0].ones), ("total", levels[0].total), ("mixed", mixed))})


def _top(table: pa.Table) -> np.ndarray:
    """The state of every context of one byte, by number."""
    ids, ones, total, mixed = (table[k].to_numpy() for k in ("id", "ones", "total", "mixed"))
    least, above = np.unique(ids & 0xFF, return_inverse=True)
    levels = [Level(least, np.bincount(above, ones, len(least)), np.bincount(above, total, len(least)), np.zeros(len(least), int)),
              Level(ids, ones, total, above)]
    state = np.zeros((3, 1 << 16))
    state[:, ids] = _predict(levels, _weigh(levels, mixed)[0], np.array([[0.0], [1.0], [0.5]]))
    return state


def _size_step(count: str) -> Column:
    """A coarse logarithmic size class; a table of counts has a few hundred at most."""
    return F.floor(F.log2(count) * 8)


def _least_step(table: DataFrame, count: str, room: int) -> int:
    """The smallest size class from which on ``table`` has at most ``room`` rows."""
    least, held = 1 << 30, 0
    for row in sorted(table.groupBy(_size_step(count).alias("step")).count().collect(), reverse=True):
        held += row["count"]
        if held > room:
            break
        least = row["step"]
    return least


def learn_contexts(pairs: DataFrame) -> DataFrame:
    """The context tree of a table of counted contexts and bytes.

    One row per ``pair``: ``score``, the byte's log10 probability in its context, and ``places``, as given.
    """
    spark = pairs.sparkSession
    tree = F.shiftright("pair", 8).bitwiseAND(0xFFFF)
    trees = pairs.withColumn("tree", tree).repartition("tree").sortWithinPartitions("tree").drop("tree")
    top = spark.sparkContext.broadcast(_top(
        trees.mapInArrow(_weigh_trees, "id bigint, ones double, total double, mixed double")
        .groupBy("id").agg(*(F.sum(k).alias(k) for k in ("ones", "total", "mixed"))).toArrow()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, n, places in _whole_trees(batches):
            levels = _levels(pairs, n)
            one = _predict(levels, _weigh(levels)[0], top.value)[2]
            total = np.zeros(len(pairs))
            for bit, ids in _bits(pairs, DEPTH):
                p = one[np.searchsorted(levels[-1].ids, ids)]
                total += np.log10(np.where(bit == 1, p, 1 - p))
            yield pa.RecordBatch.from_pydict({"pair": pairs, "places": places, "score": total})

    return written(trees.mapInArrow(score, "pair bigint, places bigint, score double"), "context-scores")


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``c`` (times in the texts that are not ``held``) and ``n`` (times in all) for every token of ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for text, held in zip(batch["text"], batch["held"]):
                seen[held.as_py()].update(tokens(text.as_py()))
            for held, table in enumerate(seen):
                n = np.fromiter(table.values(), np.int64, len(table))
                yield pa.RecordBatch.from_pydict(
                    {"word": pa.array(table.keys(), pa.binary()), "c": n * (1 - held), "n": n})

    return (docs.mapInArrow(count, "word binary, c bigint, n bigint")
            .groupBy("word").agg(F.sum("c").alias("c"), F.sum("n").alias("n")))


def _frequent(table: DataFrame, count: str, room: int) -> pa.Table:
    return table.where(_size_step(count) >= _least_step(table, count, room)).toArrow()


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text under a model learned from the rows where ``held_out`` is false.

    Adds to ``doc_id``: ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word frequency alone, 0.1 added
    to each count) and ``score`` (log10 probability by the context tree).  A null or blank text is
    its end alone.  Every input row gives one row, also if a ``doc_id`` repeats.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce(held_out, F.lit(False)).alias("held"))
    counts = written(count_words(texts), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    lexicon = counts.select("word", "n", (F.col("c") > 0).cast("double").alias("known"),
                            F.log10((F.col("c") + 0.1) / (total + 0.1 * (distinct + 1))).alias("base"))
    words = _frequent(lexicon, "n", HEAD_WORDS)
    contexts = learn_contexts(written(count_contexts(texts), "context-counts"))
    pairs = _frequent(contexts, "places", HEAD_PAIRS).sort_by("pair")
    frequent = spark.sparkContext.broadcast((
        {w.as_py(): k for k, w in enumerate(words["word"])},
        np.column_stack([words[k].to_numpy() for k in ("known", "base")]),
        # A last entry that no pair equals.
        np.append(pairs["pair"].to_numpy(), 1 << 62), np.append(pairs["score"].to_numpy(), 0.0)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values, known, scores = frequent.value
        for batch in (p for b in batches for p in portions(b, STRETCH)):
            found = [tokens(text.as_py()) for text in batch["text"]]
            sums, rare = [], []
            for words in found:
                at = list(map(places.get, words))
                rare.append([w for w, k in zip(words, at) if k is None] if None in at else [])
                sums.append(values[[k for k in at if k is not None]].sum(axis=0))
            sums = np.array(sums).reshape(-1, 2)
            score, ends, others = np.zeros(len(found)), np.zeros(len(found) + 1, np.int64), [np.zeros(0, np.int64)]
            for owner, pairs in coded_bytes(found):
                distinct_pairs, place = np.unique(pairs, return_inverse=True)
                at = np.searchsorted(known, distinct_pairs)
                seen = known[at] == distinct_pairs
                score += np.bincount(owner, np.where(seen, scores[at], 0.0)[place], len(found))
                left = ~seen[place]
                ends[1:] += np.bincount(owner[left], minlength=len(found))
                others.append(pairs[left])
            offsets = pa.array(np.cumsum(ends).astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"],
                "n_tokens": np.fromiter(map(len, found), np.int64, len(found)),
                "known": sums[:, 0], "base": sums[:, 1], "score": score, "rare": pa.array(rare, pa.list_(pa.binary())),
                "pairs": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(others)))})

    rows = written(
        docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text").mapInArrow(
            add_up, "doc_id bigint, held_out boolean, n_tokens bigint, known double, base double, score double, "
                    "rare array<binary>, pairs array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare_words = (rows.select("row", F.explode("rare").alias("word")).join(lexicon, "word")
                  .groupBy("row").agg(*(F.sum(k).alias(f"rare_{k}") for k in ("known", "base"))))
    rare_pairs = (rows.select("row", F.explode("pairs").alias("pair")).join(contexts.select("pair", "score"), "pair")
                  .groupBy("row").agg(F.sum("score").alias("rare_score")))
    value = {k: F.col(k) + F.coalesce(f"rare_{k}", F.lit(0.0)) for k in ("known", "base", "score")}
    return rows.drop("rare", "pairs").join(rare_words, "row", "left").join(rare_pairs, "row", "left").select(
        "doc_id", "held_out", "n_tokens", value["known"].cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), value["base"].alias("base_score"), value["score"].alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document under a model learned from nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)

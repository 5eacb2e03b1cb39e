"""Ranked lexical search: the documents whose words answer a query text best.

A document scores for every query word it holds: more for words that few documents
have, for repeats, and for short documents.  Each task indexes its own documents:

1. Every query word gets a posting list, the documents that hold it with their scores
   for it, and the list a sparse table that names the largest score of any stretch of
   the list in two looks.
2. The largest scores of all words of a query, added up, bound what any document of an
   interval can score.  The intervals with the highest bounds are taken first.  Each is
   split at the document with its single largest score, which is scored in full, and both
   rests get bounds of their own.
3. An interval whose bound is below the k-th best score so far is done.

Only the best ``k`` documents per task and query leave the task.  The words of up to
``BLOCK_CHARS`` characters of queries are sent to every task; more queries are
searched block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.llm.words import byte_table, word_hashes, word_spans
from shoplytics.session import written
from shoplytics.sources.tables import read_table

# Characters of query text that are searched in one pass over the documents.
BLOCK_CHARS = 5_000_000
# Characters of document text that are split into words at once.
CHARS_AT_ONCE = 1_000_000
# Entries of all posting lists of one index; a task builds as many indexes as its documents need.
POSTINGS = 1_000_000
# Intervals that are split at once.
INTERVALS = 256

# ASCII characters that are neither digits nor letters stand between words.
TABLE = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``a`` to ``b`` of a batch at a time: the hash of each word, and the row that it is in, from 0."""
    sizes = np.cumsum([len(t.as_py() or "") for t in batch["text"]])
    a = 0
    while a < len(sizes):
        b = max(a + 1, int(np.searchsorted(sizes, (sizes[a - 1] if a else 0) + CHARS_AT_ONCE)))
        texts = [t.as_py() or "" for t in batch["text"][a:b]]
        joined = "\n".join(texts)
        ends = np.cumsum([len(t.encode("utf-8", "surrogatepass")) + 1 for t in texts])
        _, starts, _ = word_spans(joined, TABLE)
        yield a, b, word_hashes(joined, TABLE), np.searchsorted(ends, starts, side="right")
        a = b


class Queries:
    """The different words of a block of queries, and which of them each query has."""

    def __init__(self, texts: list[str | None]):
        own = [np.unique(word_hashes(t, TABLE)) for t in texts]
        self.words = np.unique(np.concatenate(own)) if own else np.zeros(0, np.uint64)
        self.each = [np.searchsorted(self.words, w) for w in own]

    def held(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, query word and number of occurrences of every query word in the rows."""
        if not len(self.words):
            return (np.zeros(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        pairs, times = np.unique(rows[known] * len(self.words) + at[known], return_counts=True)
        return pairs // len(self.words), pairs % len(self.words), times


def _count(queries: Queries):
    """Per task: how many documents hold each query word; as word -1 the documents with words, as -2 all words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, docs, total = np.zeros(len(queries.words), np.int64), 0, 0
        for batch in batches:
            for _, _, hashes, rows in _texts(batch):
                _, words, _ = queries.held(hashes, rows)
                holders += np.bincount(words, minlength=len(holders))
                docs, total = docs + len(np.unique(rows)), total + len(rows)
        seen = np.flatnonzero(holders)
        yield pa.record_batch({"word": pa.array([-1, -2, *seen.tolist()], pa.int64()),
                               "n": pa.array([docs, total, *holders[seen].tolist()], pa.int64())})

    return counted


class Index:
    """Posting lists of query words over some documents, with a sparse table of their largest scores."""

    def __init__(self, doc: np.ndarray, word: np.ndarray, score: np.ndarray, n_docs: int):
        order = np.lexsort((doc, word))
        self.n_docs = n_docs
        self.doc, self.score = doc[order], score[order]
        self.key = word[order] * n_docs + self.doc
        # best[k, i] is where the largest of the 2**k scores from i on stands.
        longest = int(np.bincount(word).max()) if len(word) else 1
        self.best = np.zeros((longest.bit_length(), len(order)), np.int32)
        self.best[0] = np.arange(len(order))
        for k in range(1, len(self.best)):
            half, width = 1 << (k - 1), len(order) - (1 << k) + 1
            one, other = self.best[k - 1, :width], self.best[k - 1, half:half + width]
            self.best[k, :width] = np.where(self.score[one] >= self.score[other], one, other)

    def largest(self, low: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and value of the largest score within stretches of posting lists; value 0 for an empty one."""
        held = np.nonzero(end > low)
        low, end, size = low[held], end[held], low.shape
        # The exponent of a float is the whole part of its logarithm.
        level = np.frexp((end - low).astype(np.float64))[1] - 1
        one, other = self.best[level, low], self.best[level, end - (1 << level)]
        one_score, other_score = self.score[one], self.score[other]
        where, value = np.zeros(size, np.int32), np.zeros(size, np.int64)
        where[held], value[held] = np.where(one_score >= other_score, one, other), np.maximum(one_score, other_score)
        return where, value

    def search(self, words: np.ndarray, k: int, ids: np.ndarray, top: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The best ``k`` of ``top`` and these documents, as (-score, id) in order; documents without a score stay out."""
        low = np.searchsorted(self.key, words * self.n_docs)[None, :]
        end = np.searchsorted(self.key, (words + 1) * self.n_docs)[None, :]
        held = (end > low)[0]
        words, low, end = words[held], low[:, held], end[:, held]
        if not len(words):
            return top
        where, value = self.largest(low, end)
        bound = value.sum(axis=1)
        while len(bound):
            least = max(1, -top[-1][0] if len(top) == k else 1)
            open_ = np.flatnonzero(bound >= least)
            if not len(open_):
                break
            if len(open_) > INTERVALS:
                open_ = open_[np.argpartition(-bound[open_], INTERVALS)]
            now, later = open_[:INTERVALS], open_[INTERVALS:]
            pick = value[now].argmax(axis=1)
            doc = self.doc[where[now, pick]]
            keys = words[None, :] * self.n_docs + doc[:, None]
            place = np.searchsorted(self.key, keys)
            inside = place < end[now]
            inside[inside] = self.key[place[inside]] == keys[inside]
            scored = np.where(inside, self.score[np.minimum(place, len(self.score) - 1)], 0).sum(axis=1)
            good = scored >= least
            top = sorted([*top, *zip((-scored[good]).tolist(), ids[doc[good]].tolist())])[:k]
            new_low, new_end = np.concatenate([low[now], place + inside]), np.concatenate([place, end[now]])
            new_where, new_value = self.largest(new_low, new_end)
            low, end = np.concatenate([low[later], new_low]), np.concatenate([end[later], new_end])
            where, value = np.concatenate([where[later], new_where]), np.concatenate([value[later], new_value])
            bound = np.concatenate([bound[later], new_value.sum(axis=1)])
        return top


def _search(queries: Queries, holders: dict[int, int], k: int):
    """Per task: the best ``k`` documents of each query."""
    docs, total = holders.get(-1, 0), max(1, holders.get(-2, 0))
    weight = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * holders.get(w, 0) + 1)))
                       for w in range(len(queries.words))], np.int64)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top: list[list[tuple[int, int]]] = [[] for _ in queries.each]
        parts: list[tuple] = []

        def search_parts() -> None:
            ids, doc, word, score = (np.concatenate(x) for x in zip(*parts))
            index = Index(doc, word, score, len(ids))
            for q, words in enumerate(queries.each):
                top[q] = index.search(words, k, ids, top[q])
            parts.clear()

        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for a, b, hashes, rows in _texts(batch):
                length = 10 + 90 * np.bincount(rows, minlength=b - a) * docs // total
                doc, word, times = queries.held(hashes, rows)
                score = weight[word] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
                parts.append((ids[a:b], doc + sum(len(p[0]) for p in parts), word, score))
                if sum(len(p[1]) for p in parts) >= POSTINGS:
                    search_parts()
        if parts:
            search_parts()
        rows = [(q, doc_id, -score) for q, best in enumerate(top) for score, doc_id in best]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))],
                              ["query", "doc_id", "score"])

    return found


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Query rows, as many at a time as ``BLOCK_CHARS`` holds."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each row of ``queries``.

    ``docs`` needs an integer ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``; other
    columns are not read.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; fewer than
    ``k`` rows if fewer documents share a word with the query, none if its text is null or
    wordless.  Equal scores rank by ``doc_id``.  Every row of either table counts by itself, so
    queries with the same id have a ranking each; documents without an id count in the
    statistics but are not returned.
    """
    spark, results = docs.sparkSession, []
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    queries = queries.select("item_id", "text")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    for block in _blocks(queries):
        words = Queries([text for _, text in block])
        counts = docs.mapInArrow(_count(words), "word bigint, n bigint").groupBy("word").agg(F.sum("n"))
        best = (docs.where("doc_id IS NOT NULL")
                .mapInArrow(_search(words, dict(map(tuple, counts.collect())), k), "query bigint, doc_id bigint, score bigint")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        ids = spark.createDataFrame([(q, i) for q, (i, _) in enumerate(block)],
                                    f"query bigint, item_id {queries.schema['item_id'].dataType.simpleString()}")
        results.append(written(best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"), "search"))
    if not results:
        return queries.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"),
                                       F.lit(0).cast("bigint").alias("score"))
    for more in results[1:]:
        results[0] = results[0].union(more)
    return results[0]


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to judge how much of the benchmark a corpus covers."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

"""Repeated lines: sharded cuckoo filters in front of an exact table of who holds which line.

Boilerplate (menus, licence lines, footers) repeats over many documents.  A
``LineIndex`` knows for every line of some length which documents hold it.  Lines
held by ``min_docs`` documents or more are dropped everywhere except in
the document with the largest id.

The index has two parts.  ``holders`` is exact: one row per line key and document,
so that removing a document gives every count back as it was.  ``filters`` has
one cuckoo filter per shard of the keys, holding the repeated ones.  A cuckoo
filter takes a few bytes per key and, unlike a Bloom filter, supports removal.  Lines
are shown to their shard's filter first; most are unique and stop there, and
only the rest is looked up in the exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from shoplytics.session import written
from shoplytics.llm.words import SPACES, mix
from shoplytics.sources.tables import read_table

# Repeated keys per filter; the number of shards follows from it.
KEYS_PER_SHARD = 200_000
# Line rows that pass one copy of a filter; the rows of a shard beyond that are split.
ROWS_PER_PART = 500_000

KEY = StructType().add("a", LongType()).add("b", LongType())


class CuckooFilter:
    """A set of 64-bit keys that may report a stranger but never misses a member, and can forget one.

    Each key has a 16-bit tag in one of two buckets of four places.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, n: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(2, (n // 3).bit_length()), 4), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, 4).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashed, mask = mix(keys), np.uint64(len(self.table) - 1)
        tags = (hashed >> np.uint64(48)) | np.uint64(1)
        first = hashed & mask
        return tags.astype(np.uint16), first, first ^ (mix(tags) & mask)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        tags, first, second = self._places(keys)
        return ((self.table[first] == tags[:, None]) | (self.table[second] == tags[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> CuckooFilter:
        """Add keys not yet in the set; returns the filter to use from now on, a larger one if this one fills up."""
        mask, table = len(self.table) - 1, self.table
        for tag, first, second in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in (first, second):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = tag
                    break
            else:
                for step in range(500):
                    place = step % 4
                    tag, table[bucket, place] = int(table[bucket, place]), tag
                    bucket ^= int(mix(np.array([tag], np.uint64))[0]) & mask
                    free = np.flatnonzero(table[bucket] == 0)
                    if len(free):
                        table[bucket, free[0]] = tag
                        break
                else:
                    raise OverflowError("the filter is full")
        return self

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that were added before."""
        for tag, first, second in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in (first, second):
                held = np.flatnonzero(self.table[bucket] == tag)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


def filter_of(keys: np.ndarray) -> CuckooFilter:
    """A filter with the given distinct keys, as large as they need."""
    room = len(keys)
    while True:
        try:
            return CuckooFilter.sized(room).add(keys)
        except OverflowError:
            room *= 2


def line_key(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """128-bit key of a line without outer white space and case (A-Z); None if it is too short."""
    line = line.strip(SPACES).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "surrogatepass")) < min_chars:
        return None
    digest = np.frombuffer(xxhash.xxh3_128_digest(line), np.int64)
    return int(digest[0]), int(digest[1])


def line_holders(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``a``, ``b`` (line key) and ``doc_id``, once for each line key of each document."""
    def keys(texts: pa.Array) -> pa.Array:
        found = ({line_key(x, min_chars) for x in (t.as_py() or "").encode("utf-8", "surrogatepass").split(b"\n")}
                 for t in texts)
        return pa.array([[{"a": k[0], "b": k[1]} for k in f if k] for f in found],
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return (docs.where("doc_id IS NOT NULL").select("doc_id", F.arrow_udf(keys, ArrayType(KEY))("text").alias("keys"))
            .select(F.explode("keys").alias("k"), "doc_id").select("k.a", "k.b", "doc_id").distinct())


def _counts(holders: DataFrame) -> DataFrame:
    return holders.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which lines.  ``add`` and ``remove`` return the changed index."""

    holders: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int

    @classmethod
    def build(cls, docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> LineIndex:
        """The index of ``docs``, which needs ``doc_id`` and ``text``; rows without an id are left out."""
        holders = written(line_holders(docs, min_chars), "line-holders")
        repeated = written(_counts(holders).where(F.col("n_docs") >= min_docs), "repeated-lines")
        shards = 1 + repeated.count() // KEYS_PER_SHARD

        filters = _filters(repeated.select("a").distinct().withColumn("shard", _shard(shards)))
        return cls(holders, repeated, written(filters, "line-filters"), shards, min_docs, min_chars)

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with more documents; lines they already have in it count once."""
        new = written(line_holders(docs, self.min_chars).join(self.holders, ["a", "b", "doc_id"], "left_anti"),
                      "line-holders")
        return self._changed(self.holders.unionByName(new), new)

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents named in ``doc_ids`` (column ``doc_id``)."""
        gone = self.holders.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        return self._changed(written(self.holders.join(doc_ids.select("doc_id"), "doc_id", "left_anti"),
                                     "line-holders"), gone)

    def _changed(self, holders: DataFrame, changed: DataFrame) -> LineIndex:
        keys = changed.select("a", "b").distinct()
        recounted = _counts(holders.join(keys, ["a", "b"], "left_semi")).where(F.col("n_docs") >= self.min_docs)
        repeated = written(self.repeated.join(keys, ["a", "b"], "left_anti").unionByName(recounted), "repeated-lines")
        before, after = self.repeated.select("a").distinct(), repeated.select("a").distinct()
        moves = (after.join(before, "a", "left_anti").withColumn("joins", F.lit(True))
                 .unionByName(before.join(after, "a", "left_anti").withColumn("joins", F.lit(False)))
                 .withColumn("shard", _shard(self.shards)))

        def change(key: tuple, old: pa.Table, moved: pa.Table) -> pa.Table:
            table = CuckooFilter.from_bytes(old["filter"][0].as_py()) if len(old) else filter_of(np.zeros(0, np.uint64))
            keys, joins = moved["a"].to_numpy().view(np.uint64), moved["joins"].to_numpy()
            table.remove(keys[~joins])
            try:
                table.add(keys[joins])
            except OverflowError:
                return pa.table({"shard": [key[0].as_py()], "filter": pa.array([None], pa.binary())})
            return pa.table({"shard": [key[0].as_py()], "filter": [table.to_bytes()]})

        filters = written(self.filters.groupBy("shard").cogroup(moves.groupBy("shard"))
                          .applyInArrow(change, "shard bigint, filter binary"), "line-filters")
        full = filters.where("filter IS NULL").select("shard")
        if not full.isEmpty():
            # A filter that has no room left is built anew from the exact counts.
            anew = _filters(repeated.select("a").distinct().withColumn("shard", _shard(self.shards)).join(full, "shard", "left_semi"))
            filters = written(filters.where("filter IS NOT NULL").unionByName(anew), "line-filters")
        return replace(self, holders=holders, repeated=repeated, filters=filters)

    def drops(self) -> DataFrame:
        """``doc_id``, ``lines``: the keys of the lines that each document loses."""
        shards = _shard(self.shards)
        parts = (self.holders.groupBy(shards.alias("shard")).agg(F.count(F.lit(1)).alias("n"))
                 .select("shard", F.ceil(F.col("n") / ROWS_PER_PART).alias("parts")))
        # One row per shard: the hint is safe, as a shard stands for KEYS_PER_SHARD repeated lines.
        lines = (self.holders.withColumn("shard", shards).join(F.broadcast(parts), "shard")
                 .select("shard", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), "a", "b", "doc_id",
                         F.lit(None).cast("binary").alias("filter")))
        filters = (self.filters.join(F.broadcast(parts), "shard")
                   .select("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                           F.lit(None).cast("bigint").alias("a"), F.lit(None).cast("bigint").alias("b"),
                           F.lit(None).cast("bigint").alias("doc_id"), F.coalesce("filter", F.lit(b"")).alias("filter")))
        candidates = (lines.unionByName(filters).repartition("shard", "part")
                      .sortWithinPartitions("shard", "part", F.col("filter").isNull())
                      .mapInArrow(_pass_filter, "a bigint, b bigint, doc_id bigint"))
        return (candidates.join(self.repeated, ["a", "b"]).where("doc_id < keeper")
                .groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("lines")))


def _shard(shards: int):
    return F.pmod(F.xxhash64("a"), F.lit(shards))


def _filters(keys: DataFrame) -> DataFrame:
    """``shard``, ``filter``: a filter for the keys ``a`` of each shard."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, own in _by_shard(batches):
            yield pa.RecordBatch.from_pydict({"shard": [shard], "filter": [filter_of(own).to_bytes()]})

    return keys.repartition("shard").sortWithinPartitions("shard").mapInArrow(build, "shard bigint, filter binary")


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """The keys of each shard, from rows sorted by shard."""
    current, keys = None, []
    for batch in batches:
        numbers, values = batch["shard"].to_numpy(), batch["a"].to_numpy().view(np.uint64)
        for number in np.unique(numbers):
            if number != current and keys:
                yield current, np.concatenate(keys)
                keys = []
            current = int(number)
            keys.append(values[numbers == number])
    if keys:
        yield current, np.concatenate(keys)


def _pass_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let through the lines that their part's filter knows; the filter's row comes before them."""
    table = None
    for batch in batches:
        starts = [*np.flatnonzero(batch["filter"].is_valid().to_numpy(zero_copy_only=False)), len(batch)]
        begin = 0
        for at in starts:
            rows = batch.slice(begin, at - begin).select(["a", "b", "doc_id"])
            if len(rows) and table is not None:
                known = table.contains(rows["a"].to_numpy(zero_copy_only=False).view(np.uint64))
                rows = rows.filter(pa.array(known))
            if len(rows):
                yield rows
            if at < len(batch):
                data = batch["filter"][int(at)].as_py()
                table = CuckooFilter.from_bytes(data) if data else None
            begin = at + 1


def without_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` with the lines that ``index`` gives to another document taken out.

    ``text`` is rewritten, and ``n_lines`` and ``n_dropped`` are added (an existing
    column of that name is replaced).  A null text has one empty line and
    becomes an empty text.
    """
    min_chars = index.min_chars

    def rest(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = []
        for text, keys in zip(texts, dropped.to_pylist()):
            if keys is None:
                rows.append(None)
                continue
            gone = {(k["a"], k["b"]) for k in keys}
            lines = (text.as_py() or "").encode("utf-8", "surrogatepass").split(b"\n")
            stay = [x for x in lines if line_key(x, min_chars) not in gone]
            rows.append({"text": b"\n".join(stay).decode("utf-8", "surrogatepass"), "n": len(lines) - len(stay)})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n", pa.int32())]))

    kind = StructType().add("text", StringType()).add("n", IntegerType())
    drops = index.drops().toDF("__doc", "__lines")
    joined = docs.join(drops, docs["doc_id"] == F.col("__doc"), "left")
    text = F.coalesce("text", F.lit(""))
    return (joined.withColumn("__rest", F.arrow_udf(rest, kind)(F.when(F.col("__lines").isNotNull(), text), "__lines"))
            .withColumns({"n_lines": F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + F.lit(1),
                          "n_dropped": F.coalesce("__rest.n", F.lit(0)).cast("bigint"),
                          "text": F.coalesce("__rest.text", text)})
            .withColumn("n_lines", F.col("n_lines").cast("bigint")).drop("__doc", "__lines", "__rest"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` documents share, which stay in the largest ``doc_id`` only."""
    return without_lines(docs, LineIndex.build(docs.select("doc_id", "text"), min_docs, min_chars))


def kept_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document of the ``documents`` table keeps when repeated lines are dropped."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

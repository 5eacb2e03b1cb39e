"""Benchmark decontamination: find test items' word runs in training documents.

Every run of ten words of a benchmark item (an item of fewer words is one run)
goes into a hash set that every task gets.  A document's words are hashed as a
whole, its runs looked up in the set, and the few hits compared word by word.
The set holds ``BLOCK_WORDS`` item words at most; a larger benchmark is read in
that many-word blocks, one scan of the documents each.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from shoplytics.llm.words import byte_table, runs, word_hashes, word_spans
from shoplytics.sources.tables import read_table

RUN = 10
# Item words whose runs are sent to every task at once: about 100 MB.
BLOCK_WORDS = 1_000_000

# Everything between words: ASCII characters that are neither digits nor letters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TABLE = byte_table(SEPARATORS)

SPAN = StructType().add("start", IntegerType()).add("end", IntegerType())
HITS = (StructType().add("n_words", LongType()).add("n_hit", LongType()).add("items", ArrayType(StringType()))
        .add("spans", ArrayType(SPAN)))


def item_runs(items: list[tuple[str | None, str | None]]) -> dict[int, dict[int, dict[bytes, set]]]:
    """By run length and run hash: the words of each run, and the ids of the items that have it."""
    found: dict = defaultdict(lambda: defaultdict(dict))
    for item_id, text in items:
        data, starts, ends = word_spans(text, TABLE)
        width = min(RUN, len(starts))
        if width:
            raw = data.tobytes()
            words = [raw[s:e] for s, e in zip(starts, ends)]
            for k, h in enumerate(runs(word_hashes(text, TABLE), width).tolist()):
                found[width][h].setdefault(b" ".join(words[k:k + width]), set()).add(item_id)
    return {width: dict(by_hash) for width, by_hash in found.items()}


def hits(text: str | None, known: dict, hashes: dict[int, np.ndarray]) -> tuple[int, np.ndarray, set]:
    """Number of words, which of them lie in a known run, and the items with runs in the text."""
    words = word_hashes(text, TABLE)
    inside, items = np.zeros(len(words) + 1, np.int64), set()
    raw = None
    for width, table in hashes.items():
        own = runs(words, width)
        for k in np.flatnonzero(table[np.minimum(np.searchsorted(table, own), len(table) - 1)] == own).tolist():
            if raw is None:
                data, starts, ends = word_spans(text, TABLE)
                raw = data.tobytes()
            same = known[width][int(own[k])].get(b" ".join(raw[starts[k]:ends[k + width - 1]].split()))
            if same:
                items |= same
                inside[k] += 1
                inside[k + width] -= 1
    return len(words), np.cumsum(inside[:-1]) > 0, items


def _scan(items: list[tuple[str | None, str | None]]):
    """A column function of a text and what earlier blocks found in it."""
    known = item_runs(items)
    hashes = {width: np.sort(np.fromiter(by_hash, np.uint64, len(by_hash))) for width, by_hash in known.items()}

    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, old in zip(texts, before):
            n, hit, found = hits(text.as_py(), known, hashes)
            found.discard(None)
            if old.is_valid:
                found |= set(old["items"].as_py())
                for span in old["spans"].as_py():
                    hit[span["start"]:span["end"]] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
            rows.append({"n_words": n, "n_hit": int(hit.sum()), "items": sorted(found),
                         "spans": [{"start": s, "end": e} for s, e in zip(edges[::2].tolist(), edges[1::2].tolist())]})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return F.arrow_udf(scan, HITS)


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with a column ``hits`` that tells which of their words benchmark items share.

    ``hits`` has ``n_words``, ``n_hit``, ``items`` (sorted ids as text) and ``spans`` (word positions,
    end exclusive); an existing column of that name is replaced.  ``benchmark`` needs
    ``item_id`` and ``text``.  A null or wordless text has no words and no hits; an item
    without an id marks words, but is not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (5 * BLOCK_WORDS)
    docs = docs.withColumn("hits", F.lit(None).cast(HITS))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        docs = docs.withColumn("hits", _scan([tuple(r) for r in part.collect()])("text", "hits"))
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no run of words with a benchmark item, with their own columns."""
    found = with_benchmark_hits(docs.select(F.struct("*").alias("__row"), "text"), benchmark)
    return found.where("hits.n_hit = 0").select("__row.*")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the word runs that they share with benchmark items cut out of their texts."""
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rest = []
        for text, gone in zip(texts, spans.to_pylist()):
            raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
            if gone:
                _, starts, ends = word_spans(text.as_py(), TABLE)
                edges = [0, *(x for s in gone for x in (starts[s["start"]], ends[s["end"] - 1])), len(raw)]
                raw = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rest.append(raw.decode("utf-8", "surrogatepass"))
        return pa.array(rest, pa.string())

    found = with_benchmark_hits(docs.select(F.struct("*").alias("__row"), "text"), benchmark)
    return (found.select("__row.*", F.arrow_udf(cut, StringType())("text", "hits.spans").alias("__rest"))
            .withColumn("text", F.col("__rest")).drop("__rest"))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document are benchmark text, and from which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"))

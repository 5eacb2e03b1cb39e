"""Language identification by words first, backing off to ever shorter character runs.

A word that the model knows adds its log frequency in each language.  An unseen word
is read as runs of up to ``LONGEST`` characters: at each place the longest known
run counts, or a shorter one where that is unknown.  The language with the highest sum wins.

The model is learned from a bounded sample of labelled texts (``max_docs``, drawn by a
hash) and keeps ``max_entries`` words and as many runs per language, so it fits into every task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType
from pyspark.sql.window import Window

from shoplytics.sources.tables import read_table

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
LONGEST = 4
UNKNOWN = "und"
# Unseen words whose scores a task keeps.
CACHED_WORDS = 200_000
# Words that count as independent evidence at most; without a bound every score would be 0 or 1.
EVIDENCE = 20

PREDICTION = StructType().add("lang", StringType()).add("score", DoubleType())


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def character_runs(word: str) -> Iterator[str]:
    marked = f" {word} "
    return (marked[i:i + n] for n in range(1, LONGEST + 1) for i in range(len(marked) - n + 1))


@dataclass
class LanguageModel:
    """Log frequencies of words and character runs: one row per entry, one column per language."""

    languages: list[str]
    words: dict[str, int]
    runs: dict[str, int]
    rows: np.ndarray
    known: int = 0
    cache: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        self.known = len(self.rows)

    def _unseen(self, word: str) -> np.ndarray:
        marked, found = f" {word} ", []
        for i in range(len(marked) - 1):
            for n in range(min(LONGEST, len(marked) - i), 0, -1):
                at = self.runs.get(marked[i:i + n])
                if at is not None:
                    found.append(at)
                    break
        return self.rows[found].mean(axis=0) if found else np.zeros(len(self.languages), np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        found = words(text)
        if not found or not self.languages:
            return UNKNOWN, 0.0
        at = list(map(self.words.get, found))
        total = np.zeros(len(self.languages))
        if None in at:
            for word, row in zip(found, at):
                if row is None:
                    own = self.cache.get(word)
                    if own is None:
                        if len(self.cache) >= CACHED_WORDS:
                            self.cache.clear()
                        own = self.cache[word] = self._unseen(word)
                    total += own
            at = [x for x in at if x is not None]
        total += self.rows[at].sum(axis=0)
        odds = np.exp((total - total.max()) * min(1.0, EVIDENCE / len(found)))
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def learn(labelled: DataFrame, max_docs: int = 10_000, max_entries: int = 30_000) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are not used."""
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    share = max_docs / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(F.xxhash64("text") / F.lit(2.0 ** 64) + 0.5 < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, Counter] = {}
            for text, lang in zip(batch["text"], batch["lang"]):
                seen.setdefault(lang.as_py(), Counter()).update(words(text.as_py()))
            for lang, counts in seen.items():
                runs: Counter = Counter()
                for word, n in counts.items():
                    for run in character_runs(word):
                        runs[run] += n
                for size, table in ((0, counts), (1, runs)):
                    yield pa.RecordBatch.from_pydict({
                        "lang": [lang] * len(table), "kind": [size] * len(table),
                        "entry": list(table), "n": list(table.values())})

    counts = (labelled.mapInArrow(count, "lang string, kind bigint, entry string, n bigint")
              .groupBy("lang", "kind", "entry").agg(F.sum("n").alias("n"))
              .withColumn("kind", F.when(F.col("kind") == 0, 0).otherwise(F.length("entry"))))
    rank = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "entry"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= max_entries).drop("rank").toPandas()
    languages = sorted(top["lang"].unique())
    tables: list[dict[str, int]] = [{}, {}]
    rows = []
    for kind, part in top.groupby("kind"):
        wide = part.pivot(index="entry", columns="lang", values="n").reindex(columns=languages).fillna(0)
        smoothed = wide.to_numpy(np.float64) + 0.1
        table = tables[kind > 0]
        table.update(zip(wide.index, range(sum(map(len, rows)), sum(map(len, rows)) + len(wide))))
        rows.append(np.log(smoothed / smoothed.sum(axis=0)))
    return LanguageModel(languages, *tables, np.concatenate(rows).astype(np.float32) if rows else np.zeros((0, 0)))


def identify(text: Column | str, model: LanguageModel, spark: SparkSession) -> Column:
    """``lang`` and ``score`` (0 to 1) of a text column; a null text or one without letters is ``und``, 0."""
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.array([{"lang": lang, "score": score} for lang, score in found],
                        pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return F.arrow_udf(predict, PREDICTION)(text)


def drop_unidentified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents whose language is recognised with a probability of ``min_score`` or more.

    The model is learned from the rows of ``docs`` that have a ``lang``.  Without any such row nothing is dropped.
    """
    model = learn(docs)
    if not model.languages:
        return docs
    found = docs.select(F.struct("*").alias("row"), identify("text", model, docs.sparkSession).alias("found"))
    return found.where(F.col("found.score") >= min_score).select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, having learned from two thirds of them.

    ``held_out`` marks the third that the model has not seen, for measuring its accuracy.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify("text", model, spark).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))

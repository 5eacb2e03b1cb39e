"""Reducing re-delivered records to one current row per id.

Most records are sent once.  Ids are therefore counted first, and only records
whose id repeats are shuffled.  These are reduced by one aggregation with ``max_by``
over a ranking key: partial aggregation keeps one candidate per id and task, so a
record sent many times never builds a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.bitmaps import bitmaps, mark
from shoplytics.functions.text import chunk_number

# Order status progression: a later status supersedes an earlier delivery.
STATUS_RANK = {"delivered": 3, "shipped": 2, "processing": 1}


def status_rank(status: str = "status"):
    """delivered > shipped > processing > any other value > null."""
    expr = F.when(F.col(status).isNull(), F.lit(-1))
    for value, rank in STATUS_RANK.items():
        expr = expr.when(F.col(status) == value, F.lit(rank))
    return expr.otherwise(F.lit(0))


# Bits that tell repeated ids from others, 16 MB in all.  An id that shares the bit of a repeated one is
# reduced like it, which gives the same row.
ID_BITS = 1 << 27


def mark_repeated(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: true for every row whose ``key`` repeats, and false for most others."""
    hashes = df.select(F.xxhash64(key).alias("_id")).groupBy("_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bits = F.lit(ID_BITS)
    return mark(df, F.pmod(F.xxhash64(key), bits), bitmaps(hashes, F.pmod("_id", bits)), flag)


def _keep_best(df: DataFrame, key: str, ranking) -> DataFrame:
    marked = mark_repeated(df, key, "_repeated")
    row = F.struct(*[F.col(c) for c in df.columns])
    best = (marked.where("_repeated").groupBy(key)
            .agg(F.max_by(row, ranking).alias("_row"), F.count(F.lit(1)).alias("copies"))
            .select("_row.*", "copies"))
    return marked.where("NOT _repeated").select(*df.columns, F.lit(1).cast("bigint").alias("copies")).union(best)


def current_transactions(tx: DataFrame) -> DataFrame:
    """One row per transaction id, the copy with the most advanced status, plus its copy count."""
    return _keep_best(tx, "transaction_id", status_rank())


def session_recency():
    """Ranking of session copies: later chunk, then later end, then longer duration (nulls lowest)."""
    return F.struct(F.coalesce(chunk_number("source_file"), F.lit(-1)),
                    F.col("end_time").isNotNull(), F.col("end_time"),
                    F.col("duration_seconds").isNotNull(), F.col("duration_seconds"))


def current_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session id, the copy from the latest chunk (then latest end, longest), plus copies."""
    return _keep_best(sessions, "session_id", session_recency())

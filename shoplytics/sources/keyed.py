"""Keyed tables on Parquet: rows addressed by a text row key, cells grouped in
column families, last write wins.

A keyed table is a folder of numbered version folders (``v00000000``, ...),
plus a commit log (``_commits``: one small JSON file per committed version,
moved into place only after the version's data is complete) that records the
version's kind and, for incremental loads, which input chunks it absorbed.
A version folder without a commit record is an interrupted write and is
ignored.

Versions are either a *base* (the whole table) or a *delta* (only the rows of
one upsert).  Rows carry a ``_rank`` struct and the row with the greatest
rank wins a key, so merging is order-independent and idempotent: an upsert
just writes its rows as a delta (cost grows with the batch, not the table),
readers merge the newest base with the deltas after it, and a compaction
writes the merged result as a new base once enough deltas have piled up.
Versions are sorted by ``row_key`` so Parquet min/max statistics let prefix
scans skip row groups; a key filter on a read is pushed below the merge into
every version's scan.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplytics.sources import files

ROW_KEY = "row_key"
RANK = "_rank"
COMMITS = "_commits"
BASE, DELTA = "base", "delta"


def path_exists(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, path)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:08d}"


def family_schema(families: dict[str, list[str]]) -> list[StructField]:
    return [StructField(fam, StructType([StructField(q, StringType()) for q in quals]))
            for fam, quals in families.items()]


def _commit_dir(path: str) -> str:
    return f"{path.rstrip('/')}/{COMMITS}"


def commit_records(spark: SparkSession, path: str) -> list[dict]:
    """Committed versions in order, each ``{"version", "kind", "chunks"}``."""
    records = []
    for name in files.child_names(spark, _commit_dir(path)):
        if name.startswith("v") and name.endswith(".json"):
            record = json.loads(files.read_text(spark, f"{_commit_dir(path)}/{name}"))
            record["version"] = int(name[1:-5])
            records.append(record)
    return sorted(records, key=lambda r: r["version"])


def committed_chunks(spark: SparkSession, path: str) -> set[str]:
    """Every input chunk absorbed by a committed version."""
    return {c for r in commit_records(spark, path) for c in r.get("chunks", [])}


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Committed (version, kind) pairs in version order."""
    return [(r["version"], r["kind"]) for r in commit_records(spark, path)]


def current_version(spark: SparkSession, path: str) -> int | None:
    """The newest committed version, or None for a table that does not exist."""
    versions = _versions(spark, path)
    return versions[-1][0] if versions else None


def _record(spark: SparkSession, path: str, version: int, chunks: list[str | None], kind: str) -> None:
    text = json.dumps({"kind": kind, "chunks": [c for c in chunks if c is not None]})
    files.write_text(spark, f"{_commit_dir(path)}/v{version:08d}.json", text)


def ensure_keyed_table(spark: SparkSession, path: str, key_columns: StructType | list[StructField],
                       families: dict[str, list[str]], rank: StructType) -> None:
    """Create an empty keyed table with these families only if none exists at ``path``."""
    if current_version(spark, path) is not None:
        return
    fields = [StructField(ROW_KEY, StringType())] + list(key_columns) + family_schema(families) + \
        [StructField(RANK, rank)]
    spark.createDataFrame([], StructType(fields)).write.mode("overwrite").parquet(version_path(path, 0))
    _record(spark, path, 0, [], BASE)


def merge_rows(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Last write wins per row key: keep the row with the greatest ``_rank``.

    One hash aggregation with ``max_by``; partial aggregation keeps one
    candidate per key and task.
    """
    both = current.unionByName(updates.select(*current.columns))
    others = [c for c in current.columns if c != ROW_KEY]
    row = F.struct(*[F.col(c) for c in others])
    merged = both.groupBy(ROW_KEY).agg(F.max_by(row, F.col(RANK)).alias("_r"))
    # The key stays the grouping column itself, so key filters on a read are
    # pushed below the merge into every version's scan.
    return merged.select(ROW_KEY, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*current.columns)


def read_keyed_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table as of one committed version (the newest by default).

    The newest base at or before that version is merged with the deltas
    committed after it.
    """
    versions = [(v, k) for v, k in _versions(spark, path) if version is None or v <= version]
    if not versions:
        raise FileNotFoundError(f"no keyed table at {path}")
    base = max(v for v, k in versions if k == BASE)
    deltas = [v for v, k in versions if k == DELTA and v > base]
    table = spark.read.parquet(version_path(path, base))
    if not deltas:
        return table
    updates = spark.read.schema(table.schema).parquet(*[version_path(path, v) for v in deltas])
    return merge_rows(table, updates)


def _write_sorted(df: DataFrame, target: str, partitions: int) -> None:
    df.repartitionByRange(partitions, ROW_KEY).sortWithinPartitions(ROW_KEY).write.mode("overwrite").parquet(target)


def compact(spark: SparkSession, path: str, partitions: int | None = None) -> int:
    """Write the merged table as a new base version; returns its number."""
    merged = read_keyed_table(spark, path)
    version = current_version(spark, path) + 1
    _write_sorted(merged, version_path(path, version),
                  partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    _record(spark, path, version, [], BASE)
    return version


def upsert_rows(spark: SparkSession, path: str, updates: DataFrame, chunks: list[str | None] | None = None,
                partitions: int | None = None, compact_after: int = 8) -> int:
    """Write ``updates`` as a new delta version and commit it; returns the version number.

    Rows of the batch that share a key are reduced to the winner first.
    ``chunks`` names the inputs absorbed, for incremental loads that must
    resume after a stop.  Once ``compact_after`` deltas follow the newest
    base, the table is compacted into a new base.
    """
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"create the keyed table at {path} first")
    empty = spark.read.parquet(version_path(path, 0)).limit(0)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = versions[-1][0] + 1
    # The first write into a new (empty) table is the whole table: store it as a base.
    kind = BASE if versions == [(0, BASE)] else DELTA
    _write_sorted(merge_rows(empty, updates), version_path(path, version), n)
    _record(spark, path, version, chunks or [], kind)
    if kind == BASE:
        return version
    last_base = max(v for v, k in versions if k == BASE)
    if sum(1 for v, k in versions if k == DELTA and v > last_base) + 1 >= compact_after:
        return compact(spark, path, n)
    return version


def scan_prefix(table: DataFrame, prefix: str) -> DataFrame:
    """Rows whose key starts with ``prefix`` (literal, case-sensitive), in key order.

    ``startswith`` is pushed into the Parquet scan as a string-prefix filter.
    """
    return table.where(F.col(ROW_KEY).startswith(prefix)).orderBy(ROW_KEY)

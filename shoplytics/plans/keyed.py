"""Jobs that load sessions into keyed tables, scan them, and apply chunks incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.text import chunk_number
from shoplytics.operators import keyed_sessions as ks
from shoplytics.session import new_run_dir
from shoplytics.sources import keyed
from shoplytics.sources.tables import ShopTables

DEFAULT_SCAN_PREFIX = "user_00000007"


def load_profiles(spark: SparkSession, sessions: DataFrame, table_path: str) -> int:
    """Create the profile table if absent and upsert every session; returns the new version."""
    keyed.ensure_keyed_table(spark, table_path, ks.PROFILE_KEYS, ks.PROFILE_FAMILIES, ks.PROFILE_RANK)
    return keyed.upsert_rows(spark, table_path, ks.session_profile_rows(sessions))


def load_activity(spark: SparkSession, sessions: DataFrame, table_path: str) -> int:
    """Create the activity table if absent and upsert every session; returns the new version."""
    keyed.ensure_keyed_table(spark, table_path, ks.ACTIVITY_KEYS, ks.ACTIVITY_FAMILIES, ks.ACTIVITY_RANK)
    return keyed.upsert_rows(spark, table_path, ks.session_activity_rows(sessions))


def load_session_profiles(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load all sessions into the keyed profile table and read it back flattened."""
    path = table_path or f"{new_run_dir(spark, 'session_profiles')}/sessions"
    load_profiles(spark, ShopTables(spark, tables_dir).sessions, path)
    return ks.flat_profiles(keyed.read_keyed_table(spark, path))


def load_session_activity(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load all sessions into the keyed activity table and read it back flattened."""
    path = table_path or f"{new_run_dir(spark, 'session_activity')}/user_sessions"
    load_activity(spark, ShopTables(spark, tables_dir).sessions, path)
    return ks.flat_activity(keyed.read_keyed_table(spark, path))


def scan_user_sessions(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_SCAN_PREFIX,
                       table_path: str | None = None) -> DataFrame:
    """One user's rows of the activity table by row-key prefix, in key order.

    Loads the activity table first when no existing table is given.
    """
    path = table_path
    if path is None:
        path = f"{new_run_dir(spark, 'session_activity')}/user_sessions"
        load_activity(spark, ShopTables(spark, tables_dir).sessions, path)
    return keyed.scan_prefix(ks.flat_activity(keyed.read_keyed_table(spark, path)), prefix)


def apply_session_chunks(spark: SparkSession, sessions: DataFrame, table_path: str,
                         chunks_per_batch: int = 16, max_batches: int | None = None) -> int:
    """Apply session chunks to the activity table in ascending chunk order, resumably.

    The commit log lists the chunks every committed version absorbed.  A run
    skips committed chunks, takes the rest in order in batches, and commits
    each batch only after its version is fully written; a batch interrupted
    before its commit is redone on the next run.  ``max_batches`` stops early
    (as an interrupted run would).  Returns the number of batches applied.

    Only the list of chunk names (one per delivered file) reaches the driver.
    """
    keyed.ensure_keyed_table(spark, table_path, ks.ACTIVITY_KEYS, ks.ACTIVITY_FAMILIES, ks.ACTIVITY_RANK)
    done = keyed.committed_chunks(spark, table_path)
    names = [r[0] for r in sessions.select("source_file").distinct()
             .select("source_file", chunk_number("source_file").alias("n")).orderBy("n", "source_file").collect()]
    pending = [c for c in names if c not in done]
    applied = 0
    for start in range(0, len(pending), chunks_per_batch):
        if max_batches is not None and applied >= max_batches:
            break
        batch = pending[start:start + chunks_per_batch]
        rows = ks.session_activity_rows(sessions.where(F.col("source_file").isin(batch)))
        keyed.upsert_rows(spark, table_path, rows, chunks=batch)
        applied += 1
    return applied


def incremental_session_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                               chunks_per_batch: int = 16) -> DataFrame:
    """Apply every pending session chunk to the activity table and return its final state."""
    path = table_path or f"{new_run_dir(spark, 'session_activity')}/user_sessions"
    apply_session_chunks(spark, ShopTables(spark, tables_dir).sessions, path, chunks_per_batch)
    return ks.flat_activity(keyed.read_keyed_table(spark, path))


def top_customer_sessions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Current sessions of the top spenders."""
    t = ShopTables(spark, tables_dir)
    return ks.top_customer_sessions(t.transactions, t.sessions, k)

"""Per-batch late-data handling with an explicit event-time watermark.

Input arrives in chunks, in chunk order; a chunk may have several files and span micro-batches.  After chunk c
the watermark is the greatest event time seen in chunks up to c minus the
allowed lateness; a row of chunk c is late when its event time is earlier
than the watermark after chunk c-1.  Late rows go to a late-data table; the
rest are aggregated and added to the running state.

A micro-batch may carry several consecutive chunks: the watermark before
each chunk is then computed from the per-chunk maxima of the batch (one small
row per chunk), so the outcome is the same as one micro-batch per chunk with
far fewer batches.

State, late rows and the watermark are kept per batch id under the job's
checkpoint folder: ``state/`` (the batch's partial aggregates) and ``late/``
(Parquet) and ``meta/`` (one small JSON file per batch, written last, which
marks the batch as applied).  The running aggregate is the sum of all
batches' partial aggregates, so a batch costs as much as its own rows, not
the whole state.  A replayed batch that was already applied is skipped; one
that was interrupted rewrites its own folders, so every batch counts exactly
once.  Measures must be additive (counts and sums).
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from shoplytics.sources import files
from shoplytics.streaming import io


def _meta_file(root: str, batch_id: int) -> str:
    return f"{root}/meta/batch={batch_id:012d}.json"


def applied_batches(spark, root: str) -> list[int]:
    names = files.child_names(spark, f"{root}/meta")
    return sorted(int(n[6:-5]) for n in names if n.startswith("batch=") and n.endswith(".json"))


def read_watermark(spark, root: str, batch_id: int) -> dict:
    data = json.loads(files.read_text(spark, _meta_file(root, batch_id)))
    return {k: v if k == "chunk" else (datetime.datetime.fromisoformat(v) if v else None) for k, v in data.items()}


def fold_batch(batch: DataFrame, batch_id: int, root: str, event_time: str, lateness: datetime.timedelta,
               aggregate: Callable[[DataFrame], DataFrame], keys: list[str], measures: list[str],
               state_schema: str, chunk: Column | None = None) -> None:
    """Apply one micro-batch: set late rows aside, add the rest to the state, advance the watermark.

    ``chunk`` orders the chunks inside a batch (null: the batch is one chunk).
    """
    spark = batch.sparkSession
    state_root, late_root = f"{root}/state", f"{root}/late"
    done = applied_batches(spark, root)
    if batch_id in done:
        return
    earlier = [b for b in done if b < batch_id]
    prev = earlier[-1] if earlier else None
    before = read_watermark(spark, root, prev) if prev is not None else {}
    prev_max = before.get("max_event")
    # Read again for each result: kept in memory, a stored file's rows can take over ten times its size in one task.
    rows = batch.withColumn("_chunk", chunk if chunk is not None else F.lit(0))
    maxima = sorted(((r[0], r[1]) for r in rows.groupBy("_chunk").agg(F.max(event_time)).collect()),
                    key=lambda r: (r[0] is None, r[0]))
    running, cutoffs = prev_max, []
    for value, chunk_max in maxima:
        # A chunk that began in the batch before keeps the cutoff it began with.
        continued = chunk is not None and not cutoffs and before.get("chunk") == str(value)
        cutoffs.append((value, before["cut"] if continued else running - lateness if running is not None else None))
        if chunk_max is not None:
            running = chunk_max if running is None else max(running, chunk_max)
    cut = spark.createDataFrame(cutoffs, StructType([rows.schema["_chunk"], StructField("_cut", TimestampNTZType())]))
    marked = rows.join(F.broadcast(cut), rows["_chunk"].eqNullSafe(cut["_chunk"])).drop(cut["_chunk"])
    late = F.coalesce(F.col(event_time) < F.col("_cut"), F.lit(False))
    io.write_batch(marked.where(late).drop("_chunk", "_cut"), late_root, batch_id)
    added = aggregate(marked.where(~late).drop("_chunk", "_cut"))
    fields = spark.createDataFrame([], state_schema).schema.fields
    io.write_batch(added.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]),
                   state_root, batch_id)
    new_wm = running - lateness if running is not None else None
    files.write_text(spark, _meta_file(root, batch_id), json.dumps(
        {"max_event": running.isoformat() if running else None, "watermark": new_wm.isoformat() if new_wm else None,
         "chunk": str(cutoffs[-1][0]) if cutoffs else before.get("chunk"),
         "cut": (c := cutoffs[-1][1] if cutoffs else before.get("cut")) and c.isoformat()}))


def late_rows(spark, root: str, schema: str) -> DataFrame:
    """Every row set aside as late so far."""
    return io.read_appended(spark, f"{root}/late", schema)


def current_state(spark, root: str, schema: str, keys: list[str], measures: list[str]) -> DataFrame:
    """The running aggregate after the newest applied batch: partial aggregates summed per key."""
    done = applied_batches(spark, root)
    if not done:
        return spark.createDataFrame([], schema)
    parts = spark.read.schema(schema).parquet(*[io.batch_path(f"{root}/state", b) for b in done])
    fields = {f.name: f.dataType for f in parts.schema.fields}
    return (parts.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
            .select(*[F.col(c).cast(fields[c]).alias(c) for c in parts.columns]))

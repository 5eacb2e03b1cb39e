"""As-of join: for each event, the latest state of the same key that was in force by then."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.dates import epoch_seconds


def with_latest(events: DataFrame, states: DataFrame, key: str, at: str, since: str, within: datetime.timedelta,
                slot: datetime.timedelta = datetime.timedelta(hours=1), name: str = "latest") -> DataFrame:
    """Add to each event the state of its ``key`` with the greatest ``since`` that is not after ``at``.

    ``name`` holds that state as a struct of ``since`` and its other columns (``states`` has ``key``,
    ``since`` and columns that can be ordered).  It is null when there is no state, when the latest is
    more than ``within`` older than the event, or when the event's key or time is null.  Of states
    with the same ``since``, the greatest by the other columns counts.  Every event stays once.

    Time is cut into slots.  Each slot's latest state is passed on to the next slots of its key, and
    then each slot of each key is read through by itself.  A key with a large share of all
    rows is therefore spread over as many tasks as it has slots, and only one row per slot is ever gathered for it.
    """
    seconds = F.lit(int(slot.total_seconds()))
    state = F.struct(since, *(c for c in states.columns if c not in (key, since)))
    known = (states.where(F.col(key).isNotNull() & F.col(since).isNotNull())
             .select(F.col(key).alias("_key"), F.floor(epoch_seconds(since) / seconds).alias("_slot"),
                     F.col(since).alias("_at"), state.alias("_state")))
    placed = events.select(F.col(key).alias("_key"), F.floor(epoch_seconds(at) / seconds).alias("_slot"),
                           F.col(at).alias("_at"), F.struct("*").alias("_event"))
    timed = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    no_state = F.lit(None).cast(known.schema["_state"].dataType)

    before = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (known.select("_key", "_slot", "_state", F.lit(False).alias("_asked"))
               .union(placed.where(timed).select("_key", "_slot", no_state, F.lit(True)))
               .groupBy("_key", "_slot").agg(F.max("_state").alias("_state"), F.max("_asked").alias("_asked"))
               .withColumn("_state", F.max("_state").over(before)).where("_asked AND _state IS NOT NULL"))

    no_event = F.lit(None).cast(placed.schema["_event"].dataType)
    rows = (known.select("_key", "_slot", "_at", F.lit(1).alias("_turn"), "_state", no_event.alias("_event"))
            .union(carried.select("_key", "_slot", F.lit(None).cast(known.schema["_at"].dataType), F.lit(0), "_state", no_event))
            .union(placed.where(timed).select("_key", "_slot", "_at", F.lit(2), no_state, "_event")))
    so_far = Window.partitionBy("_key", "_slot").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.when(F.col("_found")[since] >= F.col("_at") - F.lit(within), F.col("_found"))
    found = (rows.withColumn("_found", F.max("_state").over(so_far)).where("_turn = 2")
             .select("_event.*", latest.alias(name)))
    return found.union(placed.where(~timed).select("_event.*", no_state))

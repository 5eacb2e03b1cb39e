"""Landing folders for streaming tests: a table split into arrival-ordered files."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F


def land(df, chunk, landing: str, first_mtime: int = 1_700_000_000, only=None) -> list[str]:
    """Write ``df`` as one Parquet file per value of ``chunk`` into ``landing``, with
    modification times in ascending chunk order (the file stream's arrival order).

    ``only`` limits which chunk values are written (to simulate files still to come).
    Returns the chunk values written, in order.
    """
    scratch = tempfile.mkdtemp(prefix="landing-scratch-", dir="/tmp")
    (df.withColumn("_chunk", chunk).repartition("_chunk")
     .write.mode("overwrite").partitionBy("_chunk").parquet(scratch + "/out"))
    os.makedirs(landing, exist_ok=True)
    values = sorted(d.split("=", 1)[1] for d in os.listdir(scratch + "/out") if d.startswith("_chunk="))
    written = []
    for i, value in enumerate(values):
        if only is not None and value not in only:
            continue
        for j, part in enumerate(sorted(glob.glob(f"{scratch}/out/_chunk={value}/*.parquet"))):
            target = os.path.join(landing, f"chunk-{value}-{j:03d}.parquet")
            shutil.copyfile(part, target)
            os.utime(target, (first_mtime + i, first_mtime + i))
        written.append(value)
    return written


def session_chunk():
    return F.regexp_extract("source_file", r"(\d+)", 1)


def feed_day():
    return F.regexp_extract("feed_file", r"_(\d+)_", 1)


def order_bucket(n: int = 6):
    return F.lpad(F.pmod(F.xxhash64("transaction_id"), F.lit(n)).cast("string"), 2, "0")

"""Spark session settings and the shared work folder.

Jobs that write tables or cut lineage with ``checkpoint()`` need a folder that
every executor can reach.  On a cluster that folder is ``spark.checkpoint.dir``
and must be set by whoever starts the session.  Only a local session (tests,
a laptop) gets a fresh temporary folder when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the shop workloads: adaptive execution re-plans
# joins and coalesces shuffle partitions from runtime sizes, and splits skewed
# partitions (a kiosk account or a promoted product can hold a large share of
# all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(app_name: str = "shoplytics", cores: str = "*",
                  shuffle_partitions: int = 8, extra_conf: dict | None = None) -> SparkSession:
    """A local session with the recommended settings (for tests and laptops)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a new temporary folder is made and registered as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="shoplytics-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, for one run's written tables."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder, in a folder of its own, and read it back.

    Later steps start from the stored rows, so a lost executor costs no more
    than the step it was working on.  They are also planned from the size of the
    files.  A loop must not use ``checkpoint()`` for this: it keeps the plan's size
    estimate, which every join multiplies, until planning itself takes minutes.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

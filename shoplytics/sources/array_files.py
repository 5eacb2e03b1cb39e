"""Files that hold one JSON array of sessions or orders: loaded whole or set aside whole.

A file counts as delivered only if its whole text is one valid array of objects.  A
file that was cut off, or that holds anything else, is kept as text for a new delivery,
so no part of it is loaded twice later.  For files whose good records should be
loaded in any case, see :mod:`shoplytics.sources.json_entities`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.dates import parse_iso_timestamp
from shoplytics.sources.json_entities import SESSIONS_JSON, TRANSACTIONS_JSON

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
RESULT_COLUMNS = ["file_name", "entity", "outcome", "row_count", "bad_times"]


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` and ``text`` of every file under ``path`` (a file, folder or glob)."""
    return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))


def _objects(text: Column) -> Column:
    """The text of each element, if the whole text is one valid JSON array of objects; else null."""
    # A reader of maps gives null for any other element, but stops at the array's end. As a field
    # between two others, a text with more behind the array does not leave just these two.
    as_maps = F.from_json(text, "array<map<string,string>>", STRICT)
    keys = F.json_object_keys(F.concat(F.lit('{"file": '), text, F.lit(', "end": 1}')))
    valid = text.rlike(r"^\s*\[") & F.forall(as_maps, lambda e: e.isNotNull()) & (keys == F.array(F.lit("file"), F.lit("end")))
    return F.when(valid, F.from_json(text, "array<string>", STRICT))


def load_array_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Load ``files`` (``file_name``, ``text``) into the Parquet tables ``sessions`` and ``orders`` under ``out_dir``.

    Files named ``sessions_*`` hold sessions, all others orders.  The columns are declared, never inferred: unknown
    fields are ignored, and a missing field, or one of another type, is null while the rest of its record is loaded.
    Times are parsed from ISO text; a record with a bad time keeps its other fields.  Every column of a loaded row is
    stored with its ``source_file``.  Other files go to ``quarantine`` with name and text; a null text is one of them.

    Returns one row per file: ``entity``, ``outcome`` ('loaded' or 'quarantined'), ``row_count`` and ``bad_times``, the
    loaded records without a valid start time or order time.
    """
    spark, out = files.sparkSession, out_dir.rstrip("/")
    entity = F.when(F.col("file_name").startswith("sessions_"), "session").otherwise("transaction")
    files.select("file_name", entity.alias("entity"), "text", _objects(F.col("text")).alias("objects")) \
        .withColumn("text", F.when(F.col("objects").isNull(), F.col("text"))).write.parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    judged.where("objects IS NULL").select("file_name", "text").write.parquet(f"{out}/quarantine")
    counts = []
    for kind, name, schema, times in (("session", "sessions", SESSIONS_JSON, ["start_time", "end_time"]),
                                      ("transaction", "orders", TRANSACTIONS_JSON, ["timestamp"])):
        records = (judged.where(F.col("entity") == kind).select("file_name", F.explode("objects").alias("record"))
                   .select(F.from_json("record", schema).alias("r"), F.col("file_name").alias("source_file")))
        records.select("r.*", "source_file").withColumns({t: parse_iso_timestamp(t) for t in times}).write.parquet(f"{out}/{name}")
        counts.append(spark.read.parquet(f"{out}/{name}").groupBy(F.col("source_file").alias("file_name"))
                      .agg(F.count("*").alias("row_count"), F.count_if(F.col(times[0]).isNull()).alias("bad_times")))
    return (judged.select("file_name", "entity", F.when(F.col("objects").isNull(), "quarantined").otherwise("loaded").alias("outcome"))
            .join(counts[0].union(counts[1]), "file_name", "left").fillna(0, ["row_count", "bad_times"]).select(*RESULT_COLUMNS))

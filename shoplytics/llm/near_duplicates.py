"""Near-duplicate documents: MinHash with tensored banding, every link confirmed on whole shingle sets.

Two documents are linked when their sets of five-word shingles overlap by 75%
or more of their union; linked documents form groups.

1. Documents with equal shingle sets collapse into one class, so a text copied
   a million times is compared once.
2. A table key of ordinary banding joins several MinHash values, and many
   tables need many values.  Here two small collections of ``BANDS`` half keys
   each are computed, and the tables' keys are all pairs of one half from either
   collection: ``BANDS**2`` tables from ``2 * BANDS`` half keys.
3. Classes with equal keys are candidates.  Within a key's bucket, which may
   hold a large part of all documents, classes are paired with a few others in an
   order that every pass shuffles anew.  The first pass looks at the half keys alone and joins most
   copies into groups.  Tables are built only from half keys that many classes in several groups
   share, as no other can lead to a new link; their buckets are dealt while a pass finds enough links to pay.
4. Pages from one template can fill a bucket and yet hardly link, so no pass proves that none is left.  The
   classes of buckets that still span several groups are therefore joined on their rarest shingles: a pair at
   75% shares one of these for certain, and no pair in different groups is left out.
5. Candidates are confirmed on their whole shingle sets.

Chance of missing a pair at exactly 75%: 1 in 10,000; at 80%: 1 in 200,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from shoplytics.llm.words import mix, shingle_set
from shoplytics.operators.graph import connected_components
from shoplytics.session import written
from shoplytics.sources.tables import read_table

BANDS = 12
ROWS = 2
# Buckets up to this size have all their pairs compared at once; larger ones are dealt in passes.
SMALL = 5
# Rows of a bucket that one window holds; larger buckets are split.
SPLIT = 5000
# Large buckets take turns: each pass deals one in so many of the half keys' buckets, and of the tables'.
# Classes that are much alike share dozens of tables, so they still meet several others in each pass.
HALF_TURNS, TABLE_TURNS = 3, 9
# Half keys that a pair must share to be looked at closely. A pair at 75% shares 13 of 24 on average,
# and fewer than 5 with a chance of 1 in 15,000.
MIN_SHARED = 5

_seeds = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

SIGNATURE = StructType().add("n", LongType()).add("a", LongType()).add("b", LongType()).add(
    "halves", ArrayType(LongType()))


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """``2 * BANDS`` half keys, each made from the MinHash values of ``ROWS`` hash functions."""
    # All functions at once, over stretches that stay in the processor's cache.
    least = np.min([mix(shingles[k:k + 500] * _seeds[:, None]).min(axis=1) for k in range(0, len(shingles), 500)],
                   axis=0).reshape(2 * BANDS, ROWS)
    key = np.arange(2 * BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * np.uint64(31) + least[:, k])
    return key


@F.arrow_udf(SIGNATURE)
def _signature(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        s = shingle_set(text.as_py())
        if len(s):
            places = np.arange(1, len(s) + 1, dtype=np.uint64)
            a, b = np.bitwise_xor.reduce(mix(s ^ mix(places))), (mix(s + places) * places).sum(dtype=np.uint64)
            rows.append({"n": len(s), "a": a.astype(np.int64), "b": b.astype(np.int64),
                         "halves": half_keys(s).view(np.int64)})
        else:
            rows.append({"n": 0, "a": None, "b": None, "halves": None})
    return pa.array(rows, pa.struct([("n", pa.int64()), ("a", pa.int64()), ("b", pa.int64()),
                                     ("halves", pa.list_(pa.int64()))]))


@F.arrow_udf(BinaryType())
def _shingles(texts: pa.Array) -> pa.Array:
    """The whole set as sorted 40-bit hashes: a pair of 500-shingle texts has one chance match in 4 million."""
    return pa.array([(shingle_set(t.as_py()) >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
                     for t in texts], pa.binary())


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view(np.uint64).ravel()


@F.arrow_udf(ArrayType(LongType()))
def _listed(sets: pa.Array) -> pa.Array:
    return pa.array([_unpacked(s.as_py()).view(np.int64) for s in sets], pa.list_(pa.int64()))


def _overlapping(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingle sets share at least 75% of their union."""
    for batch in batches:
        keep = []
        for x, y in zip(batch["x_set"], batch["y_set"]):
            x, y = _unpacked(x.as_py()), _unpacked(y.as_py())
            shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
            keep.append(100 * shared >= 75 * (len(x) + len(y) - shared))
        yield batch.select(["x", "y"]).filter(pa.array(keep, pa.bool_()))


def _half_buckets(classes: DataFrame) -> DataFrame:
    """``bucket``, ``rep``, ``left``, ``size``: the half keys that at least two classes share, and their collection."""
    halves = classes.select("rep", F.posexplode("halves").alias("place", "bucket")).select(
        "rep", "bucket", (F.col("place") < BANDS).alias("left"))
    return halves.join(halves.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "bucket")


def _table_buckets(halves: DataFrame) -> DataFrame:
    """``bucket``, ``rep``, ``component``, ``size``: the table keys made of these half keys that several groups share."""
    sides = halves.groupBy("rep", "component").agg(F.collect_list(F.when(F.col("left"), F.col("bucket"))).alias("l"),
                                                   F.collect_list(F.when(~F.col("left"), F.col("bucket"))).alias("r"))
    keys = (sides.select("rep", "component", F.explode("l").alias("l"), "r")
            .select("rep", "component", "l", F.explode("r").alias("r"))
            .select("rep", "component", F.xxhash64("l", "r").alias("bucket")))
    shared = (keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("least"),
                                         F.max("component").alias("most"))
              .where("least < most").select("bucket", "size"))
    return keys.join(shared, "bucket")


def _still_open(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The buckets that may hold further links: small ones have been compared in full, and one within a group stays so."""
    # One row per class meets its group, not one for each of its buckets.
    held = F.collect_list(F.struct(*(c for c in buckets.columns if c not in ("rep", "component")))).alias("held")
    large = (buckets.where(F.col("size") > SMALL).groupBy("rep").agg(held).join(groups, "rep", "left")
             .select("rep", F.coalesce("component", "rep").alias("component"), F.inline("held")))
    several = (large.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
               .where("least < most").select("bucket"))
    return written(large.join(several, "bucket"), "open-buckets")


def _candidates(buckets: DataFrame, turn: int, turns: int) -> DataFrame:
    """Pairs ``x < y`` of classes in different groups: all of a small bucket, a few per class of a large one.

    A class of a large bucket meets its neighbours in a shuffled order and the
    first class of its part of the bucket.
    """
    parts = buckets.withColumns({
        "part": F.pmod(F.xxhash64("rep", F.lit(turn)), F.ceil(F.col("size") / SPLIT)),
        "turn": F.xxhash64("rep", "bucket", F.lit(turn)), "me": F.struct("rep", "component")})
    order = "OVER (PARTITION BY bucket, part ORDER BY turn, rep)"
    near = [f"lag(me, {k}) {order}" for k in range(1, SMALL)]
    others = F.expr(f"IF(size <= {SMALL}, array({', '.join(near)}), array({near[0]}, first(me) {order}))")
    dealt = (F.col("size") <= SMALL) | (F.pmod("bucket", F.lit(turns)) == turn % turns)
    return (parts.where(dealt).select("rep", "component", others.alias("others"))
            .select("rep", "component", F.explode("others").alias("other"))
            .where("component != other.component")
            .select(F.least("rep", "other.rep").alias("x"), F.greatest("rep", "other.rep").alias("y")).distinct())


def _rare_pairs(left: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs ``x < y`` of classes in different groups that may share 75% of their shingles.

    With every set in the same order, rarest shingle first, the first shingle that such a pair shares is among
    the first quarter of the larger set and the first seventh of the smaller one.  Shingles of a template
    come later than that in pages that are less alike, so these do not meet.
    """
    members = left.select("rep", "component").distinct().join(sets.withColumnRenamed("doc_id", "rep"), "rep")
    each = members.select("rep", "component", F.explode(_listed("shingles")).alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    ordered = written(each.join(common, "shingle").groupBy("rep", "component")
               .agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("all"))
               .withColumn("n", F.size("all"))
               .select("rep", "component", "n", F.posexplode(F.expr("slice(all, 1, n - (3 * n + 3) div 4 + 1)"))
                       .alias("place", "s"))
               .select("rep", "component", "n", "place", "s.shingle",
                       F.expr("place <= n - (6 * n + 6) div 7").alias("early")), "rare-shingles")
    # Two classes in different groups are not both in a shingle's main group, so one of them is an outsider.
    main = (ordered.groupBy("shingle").agg(F.mode("component", True).alias("main"), F.min("component").alias("least"),
                                           F.max("component").alias("most"), F.max("early").alias("met"))
            .where("met AND least < most").select("shingle", "main"))
    met = ordered.join(main, "shingle")
    outsiders = met.where("component != main").drop("main")
    others = met.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("rep", "component", "n", "place", "early")))
    pairs = outsiders.where("early").join(others, "shingle").unionByName(
        outsiders.where("NOT early").join(others.where("other_early"), "shingle"))
    return (pairs.where("component != other_component AND 4 * least(n, other_n) >= 3 * greatest(n, other_n)"
                        " AND 7 * least(n - place, other_n - other_place) >= 3 * (n + other_n)")
            .select(F.least("rep", "other_rep").alias("x"), F.greatest("rep", "other_rep").alias("y")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return written(pairs.join(sets.toDF("x", "x_set"), "x").join(sets.toDF("y", "y_set"), "y")
                   .mapInArrow(_overlapping, "x bigint, y bigint"), "near-duplicate-links")


def _linked(new: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The groups after new links; earlier links live on as one link from each class to its group."""
    links = new if groups is None else new.union(groups)
    return connected_components(links.union(links.select(*links.columns[::-1])).toDF("src", "dst")) \
        .toDF("rep", "component")


def _groups(half_buckets: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """``rep``, ``component`` of all linked classes: quick passes while they find links, then all pairs still open."""
    halves = classes.select("rep", "halves")

    def dealt(buckets: DataFrame, turn: int, turns: int) -> DataFrame:
        close = (_candidates(buckets, turn, turns)
                 .join(halves.toDF("x", "x_halves"), "x").join(halves.toDF("y", "y_halves"), "y")
                 .where(F.size(F.array_intersect("x_halves", "y_halves")) >= MIN_SHARED).select("x", "y"))
        return _confirmed(close, sets)

    def extent(groups: DataFrame) -> tuple[int, int]:
        """How many classes have joined another's group, and the size of the largest group."""
        sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
        return sizes.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()

    groups = _linked(dealt(half_buckets.withColumn("component", F.col("rep")), 0, HALF_TURNS), None)
    left = written(_table_buckets(_still_open(half_buckets, groups)), "buckets")
    turn, (joined, _) = 1, extent(groups)
    while not left.isEmpty():
        new = dealt(left, turn, TABLE_TURNS)
        if new.isEmpty():
            break
        groups = _linked(new, groups)
        left = _still_open(left, groups)
        before, (joined, largest) = joined, extent(groups)
        # As many classes as were just found may still be missing, and each may meet the whole largest group below.
        # Once that is less work than another pass, passes do not pay.
        if (joined - before) * largest < left.count():
            break
        turn += 1
    if left.isEmpty():
        return groups
    rest = _confirmed(_rare_pairs(left, sets), sets)
    return groups if rest.isEmpty() else _linked(rest, groups)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the group) and ``kept`` (whether this is that document).
    A null or blank text has no shingles and is a group of its own.  Rows that
    repeat a ``doc_id`` each get a row; if their texts differ, the greatest one
    stands for them when links are confirmed.  A null ``doc_id`` is never linked: its row is kept, with a null group.
    """
    signed = written(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _signature("text").alias("s"))
                     .select("doc_id", "s.*"), "signatures")
    classes = written(signed.where("n > 0 AND doc_id IS NOT NULL").groupBy("a", "b", "n")
                      .agg(F.min("doc_id").alias("rep"), F.any_value("halves").alias("halves")), "text-classes")
    buckets = written(_half_buckets(classes), "half-buckets")
    members = buckets.select(F.col("rep").alias("doc_id")).distinct()
    sets = written(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(members, "doc_id", "left_semi")
                   .groupBy("doc_id").agg(F.max("text").alias("text"))
                   .select("doc_id", _shingles("text").alias("shingles")), "shingle-sets")
    named = classes.select("a", "b", "rep").join(_groups(buckets, classes, sets), "rep", "left") \
        .select("a", "b", F.coalesce("component", "rep").alias("component"))
    return (signed.select("doc_id", "n", "a", "b").join(named, ["a", "b"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns of ``docs`` stay.  Exact repeats of a row that stays are reduced to one.
    """
    kept = near_duplicate_groups(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    with_id = docs.where(F.col("doc_id").isNotNull()).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return with_id.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))

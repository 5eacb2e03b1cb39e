"""Personal data in texts: exact formats first, then boosted trees over wider candidates.

E-mail and IP addresses, card and phone numbers with a strict format are always
spans.  Looser patterns propose further, overlapping candidates: an address with
letters outside ASCII, of which the strict format sees only a part, or a long number
without a country code.  Gradient-boosted trees judge them by form (length, digits,
separators) and context (the characters and the word around them).  They learn from candidates of the
corpus itself: those that overlap a strict span are examples, the others counter-examples.  What makes a format
strict (plus sign and country code, check digit) is hidden from the trees, so that context decides.  Scores are
accepted down to where fewer than nine of ten candidates were examples, on a part not trained on.

All of it is DataFrame expressions and Spark ML, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.session import written
from shoplytics.sources.tables import read_table

# Possessive quantifiers and look-behinds keep the search linear on long texts; they match the same spans.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # Fewer than 16 digits are no card number, so shorter runs are not even proposed.
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATES = {
    "address": r"(?<![\p{L}\p{M}0-9._%+-])[\p{L}\p{M}0-9._%+-]++@[\p{L}\p{M}0-9-]++(?:\.[\p{L}\p{M}0-9-]++)*+",
    "number": r"(?<![0-9])\+?[0-9](?:[ ().-]{0,2}[0-9]){7,}+",
}
# A text without this cannot hold the kind; the check is much cheaper than the pattern.
NEEDS = {"email": "@", "address": "@", "phone": "+", "ip": "."}
# A plus sign and up to three digits, if a separator or a whole number of ten digits follows.
COUNTRY_CODE = r"^\+(?:[0-9]{1,3}(?=[ ().-]|[0-9]{10}$)[ ().-]*)?"
# Accepted candidates that must be right.
PRECISION = 0.9


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        def small(part: Column) -> Column:
            value = F.ltrim(part, F.lit("0"))
            return (F.length(value) <= 3) & (F.coalesce(value.try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(match, r"\."), small)
    if kind == "card":
        return F.length(_digits(match)).between(16, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


BLOCK = 200
SPAN = "struct<kind:string,start:int,end:int,match:string>"


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Every match of a pattern: ``kind``, ``start``, ``end`` (code points, end exclusive) and ``match``.

    The lengths of the stretches between matches add up to the matches' places: first within blocks of
    ``BLOCK`` matches, then over the blocks.  A text full of matches so takes about as long as its length asks for.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Each match with the length of the stretch before it; the stretch after the last match has none.
    pieces = F.filter(F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), match.alias("match"))), lambda p: p["match"].isNotNull())

    def span(start: Column, match: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"), match.alias("match"))

    def place(before: Column, piece: Column) -> Column:
        start = before["end"] + piece["gap"]
        return F.struct((start + F.length(piece["match"])).alias("end"),
                        F.array_append(before["spans"], span(start, piece["match"])).alias("spans"))

    def move(before: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: span(before["end"] + s["start"], s["match"]))
        return F.struct((before["end"] + block["end"]).alias("end"), F.array_append(before["spans"], moved).alias("spans"))

    def none(kind_of_spans: str) -> Column:
        return F.struct(F.lit(0).alias("end"), F.array().cast(kind_of_spans).alias("spans"))

    def placed(all_: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK).cast("int")), lambda k: F.aggregate(
            F.slice(all_, k * BLOCK + 1, F.lit(BLOCK)), none(f"array<{SPAN}>"), place))
        return F.flatten(F.aggregate(blocks, none(f"array<array<{SPAN}>>"), move, lambda total: total["spans"]))

    # An array of one, so that the text is searched once and not again for every block.
    spans = F.transform(F.array(pieces), placed)[0]
    return F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(F.slice(spans, 1, 0)) if kind in NEEDS else spans


def strict_spans(text: Column) -> Column:
    """The spans of strict format, by kind and place."""
    def valid(kind: str, pattern: str) -> Column:
        return F.filter(matches(text, kind, pattern), lambda s: _valid(kind, s["match"]))

    return F.concat(*(valid(kind, pattern) for kind, pattern in STRICT.items()))


def _features(match: Column, before: Column, after: Column) -> dict[str, Column]:
    def count(column: Column, pattern: str) -> Column:
        return F.length(column) - F.length(F.regexp_replace(column, pattern, ""))

    match = F.regexp_replace(match, COUNTRY_CODE, "")
    word = F.regexp_extract(before, r"(\p{L}+)[^\p{L}]*$", 1)
    return {
        "size": F.length(match), "digits": count(match, "[0-9]"), "letters": count(match, r"\p{L}"),
        "dots": count(match, r"\."), "gaps": count(match, "[ ()-]"), "at": count(match, "@"),
        "open_before": before.rlike(r"(^|[\s(<\"':])$").cast("int"), "open_after": after.rlike(r"^($|[\s)>\"',.;!?])").cast("int"),
        "word": F.length(word), "word_gap": F.length(before) - F.length(F.rtrim(before)),
        "named": F.lower(word).isin("mail", "email", "phone", "tel", "call", "fax", "card", "ip", "contact").cast("int")}


def _judged(candidates: DataFrame) -> DataFrame:
    """The candidates outside strict spans that the trees accept; none if the corpus has no examples or no counter-examples."""
    names = list(_features(F.lit(""), F.lit(""), F.lit("")))
    rows = candidates.withColumns({k: v.cast("double") for k, v in _features(F.col("match"), F.col("before"), F.col("after")).items()})
    rows = written(VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep").transform(rows)
                   .select("doc_id", "text_key", "start", "end", "label", "known", "features"), "personal-candidates")
    examples = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(3)))
    train = examples.where("part > 0")
    if train.select("label").distinct().count() < 2:
        return rows.where(F.lit(False))
    model = GBTClassifier(maxIter=15, maxDepth=4, seed=7).fit(train)
    score = F.round(vector_to_array("probability")[1], 2)
    # Scores have two decimals, so at most 101 rows come back.
    tested = model.transform(examples.where("part = 0")).groupBy(score.alias("score")).agg(
        F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("score")).collect()
    gain = most = 0.0
    threshold = None
    for row in tested:
        gain += row["right"] - PRECISION * row["n"]
        if gain > most:
            most, threshold = gain, row["score"]
    return model.transform(rows.where("NOT known")).where(score >= threshold) if threshold is not None else rows.where(F.lit(False))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every text.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``; ``strict``, the spans
    of strict format (``kind``, ``start``, ``end``), ordered by kind and place; and ``learned``,
    further spans that the trees accept, of kind ``other``.  Places count code points, ends are
    exclusive.  A null or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    wide = F.concat(*(matches(F.col("text"), kind, pattern) for kind, pattern in CANDIDATES.items()))
    context = F.transform(wide, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"),
        F.substring(F.col("text"), F.greatest(s["start"] - 19, F.lit(1)), F.least(s["start"], F.lit(20))).alias("before"),
        F.substring(F.col("text"), s["end"] + 1, F.lit(1)).alias("after")))
    digit_or_at = F.col("text").rlike("[0-9@]")
    none = F.slice(strict_spans(F.lit("")), 1, 0)
    found = written(
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", F.xxhash64("text").alias("text_key"),
                F.when(digit_or_at, strict_spans(F.col("text"))).otherwise(none).alias("strict"),
                F.when(digit_or_at, context).alias("wide")), "personal-data")
    candidates = (found.select("doc_id", "text_key", "strict", F.explode("wide").alias("c"))
                  .select("doc_id", "text_key", "c.*",
                          F.exists("strict", lambda s: (s["start"] < F.col("c.end")) & (s["end"] > F.col("c.start")))
                          .cast("double").alias("label"),
                          F.exists("strict", lambda s: (s["start"] <= F.col("c.start")) & (s["end"] >= F.col("c.end")))
                          .alias("known")))
    accepted = (_judged(candidates).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
                .agg(F.array_sort(F.collect_set(F.struct(F.col("start"), F.col("end")))).alias("spans")))
    joined = found.join(accepted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    return joined.select(
        "doc_id", F.transform("strict", lambda s: s.dropFields("match")).alias("strict"),
        F.coalesce(F.transform("spans", lambda s: F.struct(F.lit("other").alias("kind"), s["start"].alias("start"),
                                                           s["end"].alias("end"))),
                   F.transform(F.slice("strict", 1, 0), lambda s: s.dropFields("match"))).alias("learned"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each of its spans replaced by the kind in brackets; of overlapping spans the widest counts."""
    def inside(s: Column) -> Column:
        return F.exists(spans, lambda o: (o["start"] <= s["start"]) & (o["end"] >= s["end"])
                        & (o["end"] - o["start"] > s["end"] - s["start"]))

    outer = F.array_sort(F.filter(spans, lambda s: ~inside(s)), lambda a, b: a["start"] - b["start"])
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    return F.aggregate(
        outer, start,
        lambda acc, s: F.struct(
            F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0))),
                     F.lit("["), s["kind"], F.lit("]")).alias("done"), F.greatest(acc["at"], s["end"]).alias("at")),
        lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, STRICT), F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"),
                        _listed(F.concat("strict", "learned")).alias("spans"))

"""Inputs that once stopped a job: a filled-up line filter, a text full of matches, very large tables and batches."""

import pyarrow as pa
from pyspark.sql import functions as F

from shoplytics.llm import bpe, language_id, language_model, line_index, personal_data


def lines(spark, first, count):
    text = "\n".join(f"a line that many pages share {k}" for k in range(count))
    return spark.createDataFrame([(first + k, text) for k in range(3)], "doc_id bigint, text string")


def test_line_index_grows_beyond_its_first_filter(spark):
    index = line_index.LineIndex.build(lines(spark, 0, 0))
    for first, count in ((10, 60), (20, 200), (30, 300)):
        index = index.add(lines(spark, first, count))
    lost = {r.doc_id: len(r.lines) for r in index.drops().collect()}
    assert lost == {10: 60, 11: 60, 12: 60, 20: 200, 21: 200, 22: 200, 30: 300, 31: 300}


def test_text_full_of_addresses(spark):
    # Made-up addresses.
    text = " ".join(f"10.0.{k // 250}.{k % 250}" for k in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    spans = docs.select(personal_data.strict_spans(F.col("text")).alias("s")).first().s
    assert len(spans) == 20_000 and all(text[s.start:s.end] == s.match for s in spans)


def test_language_sample_of_a_huge_table_is_not_empty(spark, monkeypatch):
    docs = spark.range(3000).select(F.concat(F.lit("ein text "), "id").alias("text"), F.lit("de").alias("lang"))
    # As if the table had fifty billion rows, of which the sample is to hold ten million.
    monkeypatch.setattr(type(docs), "count", lambda self: 50_000_000_000)
    assert language_id.learn(docs, max_docs=10_000_000_000).languages == ["de"]


def test_contexts_of_a_large_batch_are_counted_in_portions(monkeypatch):
    texts = ["some words " * 5, None, "", "long " * 500, *["more words"] * 300]
    batch = pa.record_batch({"text": texts, "held": [False] * len(texts)})
    sizes, code = [], language_model.coded_bytes
    monkeypatch.setattr(language_model, "STRETCH", 1000)
    monkeypatch.setattr(language_model, "coded_bytes", lambda t: sizes.append(len(t)) or code(t))
    places = sum(sum(b["places"].to_pylist()) for b in language_model._count_contexts(iter([batch])))
    assert sizes == [3, 1, 100, 100, 100]
    assert places == sum(len(b" ".join(language_model.tokens(t))) for t in texts)


def test_token_ids_of_a_large_batch_come_in_parts():
    encoder, texts = bpe.WordEncoder(bpe.tokenizer_text()), pa.array(["two words", None, "three more words"] * 400)
    parts = list(encoder.encode_parts(texts))
    assert [len(p) for p in parts] == [500, 500, 200] and pa.concat_arrays(parts).equals(encoder.encode_all(texts))
    # The splitting rules hold no second vocabulary.
    assert encoder.rules.get_vocab_size() == 0


def test_token_ids_round_trip_in_columns(spark):
    tokenizer = spark.sparkContext.broadcast(bpe.tokenizer_text())
    docs = spark.createDataFrame([("Two words.",), (None,), ("",)], "text string").repartition(3)
    got = docs.select("text", bpe.encode("text", tokenizer).alias("ids")).withColumn("back", bpe.decode("ids", tokenizer)).collect()
    assert {(r.text, bool(r.ids), r.back == "") for r in got} == {("Two words.", True, False), (None, False, True), ("", False, True)}


def test_trees_learn_from_every_candidate(spark, monkeypatch):
    """Two thirds of the candidates are learned from, however many there are.  The phone number is made up for the test."""
    seen, fit = [], personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: seen.append(rows.count()) or fit(self, rows))
    personal_data._judged(spark.range(60_000).selectExpr(
        "id AS doc_id", "id AS text_key", "0 AS start", "11 AS end", "'+4412345678' AS match",
        "if(id % 2 = 0, 'no ', 'call ') AS before", "'' AS after", "double(id % 2) AS label", "id % 2 = 1 AS known"))
    assert 39_000 < seen[0] < 41_000

"""Every stage of the corpus pipeline on odd rows, on repeated rows and on an empty table."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, n):
    """Made-up words, different for every seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(7, 30)), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    line = "A line that three of the pages share"
    texts = {0: prose(1, 200), 1: prose(1, 199) + " changed", 2: f"{line}\n{prose(2, 60)}", 3: f"{line}\n{prose(3, 60)}",
             4: f"{line}\n{prose(4, 60)}", 5: f"{prose(5, 40)} {prose(7, 30)}", 6: None, 7: "", 8: "12 ?!", 9: prose(9, 20_000)}
    rows = [(k, t, None if k == 3 else "en", None, len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_run_keeps_clean_documents_and_drops_the_rest(spark, tables):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    # 1 is nearly 0, 5 holds a benchmark item, 6 to 8 have no letters.
    assert sorted(got) == [0, 2, 3, 4, 9]
    assert got[2].text == prose(2, 60) and got[3].text == prose(3, 60) and got[4].text.startswith("A line")
    assert got[2].n_chars == len(got[2].text) and all(r.token_ids for r in got.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=lambda x: x if isinstance(x, str) else "")
def test_stage_on_odd_and_empty_tables(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    odd = docs.where("doc_id IN (0, 6, 7)").union(docs.where("doc_id = 0")).union(
        spark.createDataFrame([(None, prose(8, 30), None, None, None)], COLUMNS))
    kept = stage(spark, odd, tables)
    assert kept.columns[:len(docs.columns)] == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 0 in ids and set(ids) <= {0, 6, 7, None}
    assert stage(spark, docs.limit(0), tables).count() == 0

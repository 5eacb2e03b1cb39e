"""Text operators on small tables with odd rows: nulls, blanks, repeats, long texts, extra columns."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplytics.llm import (archives, bpe, decontamination, fingerprints, language_id, language_model, line_index,
                            near_duplicates, personal_data)
from shoplytics.session import new_run_dir

COLUMNS = "doc_id bigint, text string, lang string, n_words int, component string"


def prose(seed: int, n: int) -> str:
    """Made-up words, different for every seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 9))) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(k, t, "en", 1, "x") for k, t in enumerate(texts)], COLUMNS)


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    changed = base.split()
    changed[100] = "changed"
    texts = [base, " ".join(changed), base.upper(), None, "", " \n\t ", "one", "one", prose(2, 30_000), prose(3, 80),
             f"{prose(4, 60)} {' '.join(base.split()[:70])} {prose(5, 60)}"]
    return table(spark, texts).cache()


def test_near_duplicates(docs):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {k: v[0] for k, v in got.items()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, v in got.items() if v[1])


def test_near_duplicates_among_pages_of_one_template(spark):
    """Pages of one template are 74% alike; ten pairs share three more words and reach 75%."""
    template, pages = prose(20, 304), 300
    texts = [f"{template} {prose(3000 + k % (pages - 10), 3)} {prose(4000 + k, 49)}" for k in range(pages)]
    got = near_duplicates.near_duplicate_groups(table(spark, texts)).where("NOT kept").collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(pages - 10 + k, k) for k in range(10)}


def test_near_duplicate_passes_end_once_they_find_little(spark, monkeypatch):
    """A class meets its group once in each pass, and few passes come before all open pairs are compared."""
    rng, passes, deal = random.Random(5), [], near_duplicates._candidates
    monkeypatch.setattr(near_duplicates, "_candidates", lambda *a: passes.append(1) or deal(*a))
    template, texts = prose(30, 150).split(), []
    for k in range(500):
        words = list(template)
        for at in rng.sample(range(150), rng.choice([1, 2, 3, 4, 5, 6])):
            words[at] = f"own{k}x{at}"
        texts.append(" ".join(words))
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in map(str.split, texts)]
    root = list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for y in range(len(texts)):
        for x in range(y):
            if 100 * len(sets[x] & sets[y]) >= 75 * len(sets[x] | sets[y]) and find(x) != find(y):
                root[max(find(x), find(y))] = min(find(x), find(y))
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {k: find(k) for k in range(len(texts))}
    assert len(passes) <= 2


def test_line_index_is_reversible(spark):
    line = "A line that many pages share"
    texts = [f"{line}\nfirst", f" {line.upper()} \nsecond", f"third\n{line}\n{line}", None, "", "short\nshort"]
    docs = table(spark, texts)
    index = line_index.LineIndex.build(docs)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_index.without_lines(docs, index).collect()}
    assert got == {0: ("first", 2, 1), 1: ("second", 2, 1), 2: (texts[2], 3, 0), 3: ("", 1, 0), 4: ("", 1, 0),
                   5: ("short\nshort", 2, 0)}
    fewer = index.remove(docs.where("doc_id = 2"))
    assert fewer.drops().isEmpty()
    again = fewer.add(docs.where("doc_id = 2"))
    assert sorted(r.doc_id for r in again.drops().collect()) == [0, 1]


def test_cuckoo_filter_never_misses_a_member():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    table = line_index.filter_of(keys)
    assert table.contains(keys).all()
    table.remove(keys[:2500])
    assert table.contains(keys[2500:]).all() and table.contains(keys[:2500]).mean() < 0.01


def test_decontamination(spark, docs):
    items = spark.createDataFrame(
        [(1, " ".join(prose(3, 80).split()[20:35])), (2, "one"), (3, None), (None, ""), (4, prose(9, 20))],
        "item_id bigint, text string")
    got = {r.doc_id: r.hits for r in decontamination.with_benchmark_hits(docs, items).collect()}
    assert got[9].n_hit == 15 and got[9].items == ["1"] and [(s.start, s.end) for s in got[9].spans] == [(20, 35)]
    assert got[6].items == ["2"] and got[3].n_words == 0 and got[0].n_hit == 0
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == 8
    cut = {r.doc_id: r.text for r in decontamination.cut_contaminated(docs, items).collect()}
    assert cut[9].split() == prose(3, 80).split()[:20] + prose(3, 80).split()[35:]


def test_encoding_equals_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.WordEncoder(bpe.tokenizer_text())
    decoder = bpe.WordDecoder(bpe.tokenizer_text())
    draw = random.Random(5)
    texts = ["".join(draw.choice("abdeinorst'<>|w/., 09\n\x1c\xa0İΣßé中") for _ in range(draw.randint(0, 50)))
             for _ in range(3000)] + ["<|endoftext|>x", "a" * 3000, "ab" * 999, prose(1, 500), "don't DON'T </w>"]
    for text in texts:
        ids = np.frombuffer(own.encode(text), "<i4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert decoder.decode(pa.array([ids], pa.list_(pa.int32())))[0].as_py() == library.decode(ids, skip_special_tokens=False)


def test_language_of_held_out_texts(spark):
    def text(seed: int, syllables: str) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(syllables.split()) for _ in range(3)) for _ in range(30))

    kinds = {"xx": "ka lo mi ne", "yy": "tsch ung ber ei"}
    rows = [(k * 2 + n, text(k * 2 + n, s), lang) for k in range(40) for n, (lang, s) in enumerate(kinds.items())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.learn(docs.where("doc_id < 60"))
    assert all(model.predict(t)[0] == lang for k, t, lang in rows if k >= 60)
    assert model.predict(None) == model.predict("12 ?!") == ("und", 0.0)


def test_language_model_counts_and_prefers_seen_text(spark, docs):
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs["doc_id"] == 10).collect()}
    assert got[3].n_tokens == got[4].n_tokens == 1 and got[0].n_tokens == 201
    assert got[0].n_known == 201 and got[10].n_known < got[10].n_tokens
    assert got[0].score == got[2].score
    other = table(spark, [prose(1, 300), "xyz " * 300])
    seen, strange = language_model.score_texts(other, other["doc_id"] == 1).orderBy("doc_id").collect()
    assert seen.score > 2 * strange.score


def test_language_model_reads_on_across_words(spark):
    """The same words in another order are less likely, and long texts are coded in stretches."""
    words = prose(40, 60).split()
    other = random.Random(1).sample(words, len(words))
    texts = table(spark, [" ".join(words)] * 20 + [" ".join(words), " ".join(other)])
    *_, seen, shuffled = language_model.score_texts(texts, texts["doc_id"] >= 20).orderBy("doc_id").collect()
    assert seen.base_score == pytest.approx(shuffled.base_score)
    assert seen.score > shuffled.score + 20


def test_language_model_joins_rare_words_and_contexts(spark, docs, monkeypatch):
    whole = {r.doc_id: r.score for r in language_model.score_texts(docs, docs["doc_id"] == 10).collect()}
    monkeypatch.setattr(language_model, "HEAD_WORDS", 5)
    monkeypatch.setattr(language_model, "HEAD_PAIRS", 50)
    for r in language_model.score_texts(docs, docs["doc_id"] == 10).collect():
        assert r.score == pytest.approx(whole[r.doc_id])


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    texts = ["Mail a.b@mail.example.com, now", "card 4111 1111 1111 1111 at 10.0.0.1", "+49 30 1234567", "999.1.1.1", None, ""]
    docs = table(spark, texts)
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.strict]
           for r in personal_data.find_personal_data(docs).collect()}
    assert got == {0: [("email", "a.b@mail.example.com")], 1: [("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")],
                   2: [("phone", "+49 30 1234567")], 3: [], 4: [], 5: []}


def test_phone_number_without_country_code_is_found_by_context(spark):
    # All numbers are made up for the test.
    texts = [f"please call +1 555 {100 + k} {4000 + k} today" for k in range(300)]
    texts += [f"your order 555 {100 + k} {4000 + k} has left" for k in range(200)]
    texts += [f"please call 555 {500 + k} {7000 + k} today" for k in range(5)]
    got = {r.doc_id: [(s.start, s.end) for s in r.learned]
           for r in personal_data.find_personal_data(table(spark, texts)).where("size(learned) > 0").collect()}
    assert got == {k: [(12, 24)] for k in range(500, 505)}


def test_fingerprints():
    text = prose(1, 500)
    changed = text[:2000] + prose(2, 100)
    one, other = map(fingerprints.fingerprint_of, (text, changed))
    assert one == fingerprints.fingerprint_of(text) != other
    assert fingerprints.likeness_of(one, other) > 0.4 > 0.1 > fingerprints.likeness_of(one, fingerprints.fingerprint_of(prose(3, 500)))
    a, b = (fingerprints.PrefixHashes(t.encode()) for t in (text, changed))
    assert a.common_extension(0, b, 0) == len(os.path.commonprefix([text, changed]))
    assert fingerprints.fingerprint_of(None) == fingerprints.fingerprint_of("")


def test_archives_round_trip(spark):
    long = prose(1, 400)
    pages = spark.createDataFrame([(1, "http://a", long), (2, None, long), (3, "http://c", "é" * 10), (4, "http://d", None),
                                   (5, "http://e", "é" * 10)], "page_id bigint, url string, html string")
    got = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages, new_run_dir(spark, "t"))).collect()}
    assert (got[1].record_type, got[1].refers_to, got[1].payload) == ("revisit", 2, None)
    assert bytes(got[2].payload).decode() == long and got[5].record_type == "response" and got[4].payload_bytes == 0
    assert got[1].payload_digest == hashlib.sha1(long.encode()).hexdigest() and re.match("http", got[1].url)

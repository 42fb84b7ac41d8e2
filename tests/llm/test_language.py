"""Cross-parsing against a plain longest-match loop, and accuracy on held-out texts."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm.language import CrossParser, document_languages, fit_languages, identify_languages, letters, suffix_automaton, with_known_language


def count_phrases(text, sample):
    phrases, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        phrases, at = phrases + 1, at + size
    return phrases


def test_automaton_accepts_exactly_the_substrings():
    data = b"abcabxabcd"
    moves, parts = suffix_automaton(data), {data[i:j] for i in range(10) for j in range(i, 11)}
    for text in {*parts, b"bb", b"abd", b"xc", b"dab"}:
        state = 0
        for byte in text:
            state = moves[state].get(byte) if state is not None else None
        assert (state is not None) == (text in parts)


def test_phrases_equal_the_plain_loop():
    samples = {"a": b"the cat sat on the mat", "b": b"der hund und die katze"}
    parser = CrossParser.fit(samples)
    texts = ["the cat and the hund", "", "zzz", "katze on the mat der", "x"]
    from tessera.llm.words import text_bytes

    got = parser.phrases(*text_bytes(pa.array(texts)))
    for row, text in zip(got.tolist(), texts, strict=True):
        assert row == [count_phrases(text.encode(), samples[x]) for x in ("a", "b")]


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in document_languages(spark, folder).collect() if r.held_out]
    assert len(rows) > 200
    assert sum(r.lang_pred == labels[r.doc_id] for r in rows) >= 0.98 * len(rows)


@pytest.fixture(scope="module")
def docs(documents):
    rows = [(i, "the cat sat on the mat " * 3, "en") for i in range(5)] + [(9, "der hund und die katze", "de")]
    return documents([*rows, (20, None, "de"), (21, "", "en"), (22, "12 !?", None), (23, "Der Hund " * 5000, None), (23, "the mat", None)])


def test_odd_texts(docs):
    rows = identify_languages(docs, fit_languages(docs)).collect()
    found = {(r.doc_id, r.text and r.text[:3]): (r.lang_pred, r.score) for r in rows}
    assert len(rows) == 11 and all(0 <= r.score <= 1 for r in rows)
    assert [found[k] for k in [(20, None), (21, ""), (22, "12 ")]] == [("und", 0.0)] * 3
    assert found[(23, "Der")][0] == "de" and found[(23, "the")][0] == "en"


def test_nothing_to_learn_from(documents):
    unlabelled = documents([(1, "some text")])
    assert fit_languages(unlabelled) is None
    assert identify_languages(unlabelled, None).first().lang_pred == "und"


def test_filter_keeps_texts_with_a_language(docs):
    kept = with_known_language(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 9, 23, 23]


def test_documents_with_a_language_pass_whole(spark):
    rows = [(i, "en", "the cat sat on the mat", 7, "mine") for i in range(8)] + [(8, None, "12 !", 7, "mine"), (9, None, None, 7, "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, score int, lang_pred string")
    kept = with_known_language(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[:8]


def test_marks_without_a_letter_have_no_language(spark):
    texts = ["❤️ 12", "1️⃣", "́", "é", "été"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(letters(F.col("t"))).collect()]
    assert got == ["", "", "", "é", "été"]


def test_missing_languages_are_filled_in(documents):
    rows = [(i, t, lang, "s") for i, (t, lang) in enumerate([("the cat and the dog sat there", "en"), ("der hund und die katze waren da", "de")] * 8)]
    docs = documents([*rows, (90, "the dog and the cat", None, "s"), (91, "42 ❤️", "en", "s")])
    kept = {r.doc_id: r.lang for r in with_known_language(docs).collect()}
    assert kept[90] == "en" and 91 not in kept and len(kept) == 17

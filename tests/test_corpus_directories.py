"""Labelled corpus directories read from JSON-lines files. The articles are made up for the tests."""

import json
import os
import tempfile

import pytest

from tessera.plans import corpus
from tessera.plans.corpus import ingest_corpus, read_labelled_directories, write_broken_lines

DIRS = "corpus string, label int, path_glob string"


def write(root, folder, name, ids):
    os.makedirs(os.path.join(root, folder), exist_ok=True)
    with open(os.path.join(root, folder, name), "w", encoding="utf-8") as out:
        out.writelines(json.dumps({"id": i, "title": f"t{i}", "text": f"text {i}"}) + "\n" for i in ids)


def test_rows_carry_the_label_of_their_file(spark):
    root = tempfile.mkdtemp(prefix="corpora-")
    write(root, "a b%", "wiki_00", ["1", "2"])
    write(root, "a b%", "wiki_01", ["3"])
    write(root, "a b%", "notes", ["99"])
    write(root, "é/wiki_07", "part-0", ["4"])
    write(root, "é/wiki_07", "_SUCCESS", ["98"])
    write(root, "unlisted", "wiki_00", ["97"])
    os.makedirs(os.path.join(root, "empty", "wiki_00"))
    dirs = [("one", 1, "a b%/wiki_*"), ("two", 2, "é/wiki_*"), ("none", None, "missing/*"), ("bare", 3, "empty/wiki_*")]
    rows = read_labelled_directories(spark, root, spark.createDataFrame(dirs, DIRS)).where("reason IS NULL").collect()
    assert sorted((r.id, r.text, r.corpus, r.label) for r in rows) == [
        ("1", "text 1", "one", 1), ("2", "text 2", "one", 1), ("3", "text 3", "one", 1), ("4", "text 4", "two", 2)
    ]
    with pytest.raises(FileNotFoundError):
        read_labelled_directories(spark, root, spark.createDataFrame([("x", 1, "missing/*")], DIRS))
    assert read_labelled_directories(spark, root, spark.createDataFrame([], DIRS)).collect() == []


def test_many_directories_in_one_scan(spark):
    root, n = tempfile.mkdtemp(prefix="corpora-"), 1000
    for i in range(n):
        write(root, f"c{i}", "wiki_00", [str(i)])
    dirs = spark.createDataFrame([(f"c{i}", i, f"c{i}/wiki_**") for i in range(n)], DIRS)
    out = ingest_corpus(spark, root, dirs, os.path.join(root, "out"))
    assert out.where("id = label AND corpus = concat('c', id) AND has_words").count() == n


def test_broken_lines_are_set_aside_with_their_file(spark):
    root = tempfile.mkdtemp(prefix="corpora-")
    good = ['{"id":"1","text":"a"}', ' {"id":"2","url":null,"text":"caf\\u00e9\\n","id":"3"}\r']
    bad = {
        "": "empty", '{"id":"4","text":"cut o': "malformed", '{"id":"5"} {"id":"6"}': "malformed", "<doc>": "malformed", "null": "not_object",
        '["a"]': "not_object", '{"id":7,"text":"n"}': "bad_field", '{"text":"no id"}': "bad_field", '{"id":"8","text":["a"]}': "bad_field",
    }
    os.makedirs(os.path.join(root, "AA"))
    with open(os.path.join(root, "AA", "wiki_00"), "w", encoding="utf-8", newline="") as out:
        out.write("\n".join([good[0], *bad, good[1]]) + "\n")
    articles = ingest_corpus(spark, root, spark.createDataFrame([("AA", 1, "AA/wiki_*")], DIRS), os.path.join(root, "out"))
    assert sorted((r.id, r.text, r.label) for r in articles.collect()) == [("1", "a", 1), ("3", "café\n", 1)]
    broken = spark.read.parquet(os.path.join(root, "out-broken"))
    assert {r.line: r.reason for r in broken.collect()} == bad and broken.where("file LIKE '%/AA/wiki_00'").count() == len(bad)


def test_only_files_with_broken_lines_are_read_again(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="corpora-")
    for name in ("wiki_00", "wiki_01", "wiki_02"):
        write(root, "AA", name, [name])
    with open(os.path.join(root, "AA", "wiki_01"), "a", encoding="utf-8") as out:
        out.write("<doc>\n")
    again = []
    monkeypatch.setattr(corpus, "write_broken_lines", lambda rows, path: (again.append(rows), write_broken_lines(rows, path)))
    dirs = spark.createDataFrame([("AA", 1, "AA/wiki_*")], DIRS)
    assert ingest_corpus(spark, root, dirs, os.path.join(root, "out")).count() == 3
    assert {os.path.basename(r.file) for r in again[0].select("file").collect()} == {"wiki_01"}
    assert [r.line for r in spark.read.parquet(os.path.join(root, "out-broken")).collect()] == ["<doc>"]
    # Without broken lines, or without directories, there is an empty table of them.
    for out, listed in (("clean", [("AA", 1, "AA/wiki_02")]), ("none", [])):
        ingest_corpus(spark, root, spark.createDataFrame(listed, DIRS), os.path.join(root, out))
        broken = spark.read.parquet(os.path.join(root, f"{out}-broken"))
        assert broken.columns == ["file", "line", "reason"] and broken.count() == 0


def test_broken_lines_are_kept_when_there_is_no_article(spark):
    root = tempfile.mkdtemp(prefix="corpora-")
    os.makedirs(os.path.join(root, "AA"))
    with open(os.path.join(root, "AA", "wiki_00"), "w", encoding="utf-8") as out:
        out.write("<doc>\n[]\n")
    assert ingest_corpus(spark, root, spark.createDataFrame([("AA", 1, "AA/wiki_*")], DIRS), os.path.join(root, "out")).count() == 0
    assert {r.line for r in spark.read.parquet(os.path.join(root, "out-broken")).collect()} == {"<doc>", "[]"}

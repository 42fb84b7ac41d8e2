"""Jump hashing against a plain loop, and gapless numbers."""

import zlib
from collections import defaultdict

import pytest

from tessera.llm.numbering import number_rows
from tessera.llm.sharding import assign_shards, document_shards, write_shards


def jump(key, shards):
    key, at, after = key % 2**64, -1, 0
    while after < shards:
        at = after
        key = (key * 2862933555777941757 + 1) % 2**64
        after = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


@pytest.mark.parametrize("shards", [1, 2, 24, 1000])
def test_shards_equal_the_loop(spark, shards):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *range(2, 300)]
    rows = assign_shards(spark.createDataFrame([(k, "kept") for k in keys], "doc_id long, shard string"), shards=shards).collect()
    assert {r.doc_id: r.shard for r in rows} == {k: jump(k, shards) for k in keys}
    assert {r.doc_id: r.grown_shard for r in rows} == {k: jump(k, shards + 1) for k in keys}


def test_text_keys_and_nulls(spark):
    rows = assign_shards(spark.createDataFrame([("a",), ("a",), (None,)], "doc_id string")).collect()
    assert len({r.shard for r in rows if r.doc_id}) == 1
    assert next(r.shard for r in rows if r.doc_id is None) == jump(0, 24)


def test_numbers_have_no_gaps_even_among_copies(spark):
    rows = [("a", 1)] * 500 + [("b", i) for i in range(7)] + [(None, 1)] * 9
    got = defaultdict(list)
    for r in number_rows(spark.createDataFrame(rows, "g string, v int"), ["g"], "n", blocks=8).collect():
        got[r.g].append(r.n)
    assert {k: sorted(v) for k, v in got.items()} == {"a": list(range(500)), "b": list(range(7)), None: list(range(9))}


def test_document_columns(spark, documents, scratch):
    path = f"{scratch}/shards"
    documents([(1, "é"), (2, None), (3, "")]).write.parquet(f"{path}/documents.parquet")
    rows = {r.doc_id: r for r in document_shards(spark, path).collect()}
    assert [(rows[i].size, rows[i].text_crc32) for i in (1, 2, 3)] == [(10, zlib.crc32("é".encode())), (8, 0), (8, 0)]


def test_written_shards_hold_every_row(spark, documents, scratch):
    docs = documents([(i, "t") for i in range(50)])
    write_shards(docs, f"{scratch}/written", shards=4, files_per_shard=2)
    rows = spark.read.parquet(f"{scratch}/written").collect()
    assert {r.doc_id: r.shard for r in rows} == {i: jump(i, 4) for i in range(50)}

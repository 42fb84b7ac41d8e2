"""Words, stop words, hash buckets and TF-IDF on a tiny corpus with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import hash_bucket, without_stop_words, words
from tessera.operators import tfidf as tf_ops

TINY = [
    ("1", "The cat and the dog."),
    ("2", "Cat, cat; DOG!"),
    ("9", "Don't feed the fish"),
    ("10", "fish feed café 42"),
    ("11", "the and of 123"),
    ("12", "dog cat"),
]


def murmur3_spark(data: bytes, seed: int = 42) -> int:
    """Spark SQL's hash: Murmur3 x86-32 where each trailing byte is mixed as its own block."""

    def mix_k1(k1):
        k1 = (k1 * 0xCC9E2D51) & 0xFFFFFFFF
        k1 = ((k1 << 15) | (k1 >> 17)) & 0xFFFFFFFF
        return (k1 * 0x1B873593) & 0xFFFFFFFF

    def mix_h1(h1, k1):
        h1 ^= k1
        h1 = ((h1 << 13) | (h1 >> 19)) & 0xFFFFFFFF
        return (h1 * 5 + 0xE6546B64) & 0xFFFFFFFF

    h1 = seed
    n = len(data) - len(data) % 4
    for i in range(0, n, 4):
        h1 = mix_h1(h1, mix_k1(int.from_bytes(data[i:i + 4], "little")))
    for b in data[n:]:
        signed = b - 256 if b > 127 else b
        h1 = mix_h1(h1, mix_k1(signed & 0xFFFFFFFF))
    h1 ^= len(data)
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & 0xFFFFFFFF
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & 0xFFFFFFFF
    h1 ^= h1 >> 16
    return h1 - (1 << 32) if h1 >= (1 << 31) else h1


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(TINY + [("13", None), ("1", "The cat and the dog.")], "id string, text string")


def test_words_and_stop_words(tiny):
    rows = {r["id"]: (r["w"], r["f"]) for r in tiny.select("id", words(F.col("text")).alias("w"), without_stop_words(words(F.col("text"))).alias("f")).collect()}
    assert rows["10"][0] == ["fish", "feed", "caf"]
    assert rows["9"][0] == ["don", "t", "feed", "the", "fish"]
    assert rows["9"][1] == ["feed", "fish"]
    assert rows["2"][1] == ["cat", "cat", "dog"]
    assert rows["11"][1] == []
    assert rows["13"] == ([], [])


def test_hash_bucket_matches_murmur3(spark):
    terms = ["cat", "dog", "fish", "caf", "feed", "a", "ab", "abc", "abcd", "abcde", "leaguenight", "zzzzzzzzz"]
    df = spark.createDataFrame([(t,) for t in terms], "t string")
    got = {r["t"]: (r["h"], r["b"]) for r in df.select("t", F.hash("t").alias("h"), hash_bucket(F.col("t"), 20).alias("b")).collect()}
    for t in terms:
        h = murmur3_spark(t.encode())
        assert got[t][0] == h
        assert got[t][1] == h % 20


def test_tfidf_on_tiny_corpus(spark, tiny):
    bucketed = tf_ops.article_terms(tiny, 20)
    assert bucketed.where("bucket = -1").count() == 7
    assert bucketed.where("bucket = -1 and tf != 1.0").count() == 0
    idf = {r["bucket"]: r["idf"] for r in tf_ops.idf_table(bucketed, 20).collect()}
    n = 7
    assert idf[16] == pytest.approx(math.log((n + 1) / (5 + 1)))
    assert idf[2] == pytest.approx(math.log((n + 1) / 2))
    assert idf[0] == pytest.approx(math.log(n + 1))
    tf = {(r["id"], r["bucket"]): r["tf"] for r in tf_ops.term_frequencies(bucketed).collect()}
    assert tf[("2", 16)] == 2.0 and tf[("9", 16)] == 1.0
    assert ("11", 16) not in tf
    vectors = {r["id"]: r["vector"] for r in tf_ops.unit_vectors(bucketed, 20).collect()}
    assert len(vectors) == 7
    assert all(v == 0.0 for v in vectors["11"]) and all(v == 0.0 for v in vectors["13"])
    for key in ("1", "2", "9", "10", "12"):
        assert sum(x * x for x in vectors[key]) == pytest.approx(1.0)
        assert min(vectors[key]) >= 0.0


def test_dense_weights_keep_empty_articles(spark, tiny):
    dense = {r["id"]: r["weights"] for r in tf_ops.dense_tfidf(tf_ops.article_terms(tiny, 20), 20).collect()}
    assert set(dense) == {"1", "2", "9", "10", "11", "12", "13"}
    assert len(dense["11"]) == 20 and sum(dense["11"]) == 0.0

"""The text stages, written as built-in expressions, agree with the MLlib stages they replace."""

import os

import pytest
from pyspark.ml.feature import IDF, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.functions.text import ENGLISH_STOP_WORDS, without_stop_words, words
from tessera.operators import tfidf as tf_ops
from tessera.sources import tables


@pytest.fixture(scope="module")
def articles(spark, data_root):
    return tables.articles(spark, os.path.join(data_root, "sf0.001")).dropDuplicates(["id"])


def test_stop_list_is_the_mllib_default(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokenizer_and_stop_words_match_mllib(articles):
    df = articles.select("id", F.coalesce("text", F.lit("")).alias("text"))
    stages = RegexTokenizer(inputCol="text", outputCol="ml_words", pattern="[^A-Za-z]+", toLowercase=True).transform(df)
    stages = StopWordsRemover(inputCol="ml_words", outputCol="ml_filtered").transform(stages)
    ours = stages.select(
        "id",
        F.filter("ml_words", lambda w: w != F.lit("")).alias("ml_words"),
        F.filter("ml_filtered", lambda w: w != F.lit("")).alias("ml_filtered"),
        words(F.col("text")).alias("w"),
        without_stop_words(words(F.col("text"))).alias("f"),
    )
    assert ours.where((F.col("ml_words") != F.col("w")) | (F.col("ml_filtered") != F.col("f"))).count() == 0


def test_idf_and_normalizer_match_mllib(spark, articles):
    bucketed = tf_ops.article_terms(articles, 20)
    tf = tf_ops.term_frequencies(bucketed)
    rows = {}
    for r in tf.collect():
        rows.setdefault(r["id"], {})[r["bucket"]] = r["tf"]
    ids = [r["id"] for r in bucketed.where("bucket = -1").select("id").collect()]
    schema = StructType([StructField("id", StringType()), StructField("tf", VectorUDT())])
    vec = spark.createDataFrame([(i, SparseVector(20, sorted(rows.get(i, {}).items()))) for i in ids], schema)
    model = IDF(inputCol="tf", outputCol="w").fit(vec)
    ours = {r["bucket"]: r["idf"] for r in tf_ops.idf_table(bucketed, 20).collect()}
    for b, v in enumerate(model.idf.toArray()):
        assert ours[b] == pytest.approx(v, abs=1e-12)
    normed = Normalizer(inputCol="w", outputCol="n").transform(model.transform(vec))
    theirs = {r["id"]: r["n"].toArray() for r in normed.collect()}
    mine = {r["id"]: r["vector"] for r in tf_ops.unit_vectors(bucketed, 20).collect()}
    for i in ids:
        assert list(mine[i]) == pytest.approx(list(theirs[i]), abs=1e-12)

"""Laws the queries must keep on real tables, and independence from the partition count."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.plans import models, similarity


@pytest.fixture(scope="module")
def graph(spark, small_dir):
    return similarity.similarity_graph(spark, small_dir)


def test_pagerank_sums_to_vertex_count(spark, graph):
    vertices, edges = graph
    ranks = g.pagerank(vertices, edges)
    n = vertices.count()
    assert ranks.count() == n
    assert ranks.agg(F.sum("pagerank")).first()[0] == pytest.approx(n)
    sources = edges.select("dst").distinct()
    no_in = ranks.join(sources, ranks["id"] == sources["dst"], "left_anti")
    lowest = ranks.agg(F.min("pagerank")).first()[0]
    assert no_in.where(F.abs(F.col("pagerank") - F.lit(lowest)) > 1e-9).count() == 0


def test_triangles_and_components_laws(spark, graph):
    vertices, edges = graph
    tri = g.triangle_counts(vertices, edges, assume_distinct=True)
    assert tri.agg(F.sum("count")).first()[0] % 3 == 0
    comps = g.connected_components(vertices, edges, assume_distinct=True)
    c = comps.select(F.col("id").alias("cid"), "component")
    ends = edges.join(c.withColumnRenamed("component", "cs"), edges["src"] == F.col("cid")).drop("cid").join(
        c.withColumnRenamed("component", "cd"), edges["dst"] == F.col("cid")
    )
    assert ends.where(F.col("cs") != F.col("cd")).count() == 0
    labels = comps.select("component").distinct()
    assert labels.join(comps, labels["component"] == comps["id"], "left_anti").count() == 0
    assert comps.where(F.col("component") > F.col("id")).count() == 0


def test_topic_mixtures_sum_to_one(spark, small_dir):
    mixes = models.lda_document_topics(spark, small_dir).groupBy("id").agg(
        F.sum("probability").alias("s"), F.count(F.lit(1)).alias("k")
    )
    assert mixes.where(F.col("k") != 3).count() == 0
    assert mixes.where((F.abs(F.col("s") - F.lit(1.0)) > 1e-6) & (F.col("s") != F.lit(0.0))).count() == 0


def test_kmeans_sizes_cover_the_corpus(spark, small_dir):
    centres = models.kmeans_centres(spark, small_dir)
    wide = models.model_input(spark, small_dir)
    assert centres.count() == 3
    assert centres.agg(F.sum("size")).first()[0] == wide.count()


@pytest.mark.parametrize("name", ["tfidf", "pagerank", "components", "top_hashtags", "first_match"])
def test_results_do_not_depend_on_partition_count(spark, small_dir, name):
    from tessera.plans import features, messages

    fn = {
        "tfidf": features.tfidf,
        "pagerank": similarity.pagerank,
        "components": similarity.components,
        "top_hashtags": messages.top_hashtags,
        "first_match": messages.first_match,
    }[name]

    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in fn(spark, small_dir).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")

    assert run(1) == run(7)

"""Centres kept up to date cost little more than a full fit, in any order of arrival. Articles are made up for the tests."""

import os
import random
import tempfile

import numpy as np

from tessera.operators import clustering as cl
from tessera.operators import tfidf as tf_ops
from tessera.operators.summaries import SUMMARY, best_centres, nearest_of, summarize
from tessera.session import cut_lineage
from tessera.sources.schemas import ARTICLES
from tessera.streaming import jobs

TOPICS = [["goal", "match", "league", "coach"], ["river", "bridge", "valley", "hill"], ["opera", "violin", "choir", "sonata"]]


def test_a_summary_keeps_weight_and_mean(spark):
    points = np.random.default_rng(1).normal(0, 3, (30_000, 4))
    rows = spark.createDataFrame([(1.0, [float(x) for x in p]) for p in points], SUMMARY).repartition(5)
    means = summarize(rows, size=50).collect()
    weights, places = np.array([r.weight for r in means]), np.array([r["mean"] for r in means])
    assert len(means) <= 50 and weights.sum() == len(points)
    assert np.allclose(weights @ places / weights.sum(), points.mean(0))
    assert summarize(rows.limit(0)).count() == 0


def test_few_different_points_give_coinciding_centres():
    for points in (np.zeros((4, 2)), np.array([[0.0, 0.0], [5.0, 5.0]])):
        centres = best_centres(np.ones(len(points)), points, 3)
        assert centres.shape == (3, 2) and nearest_of(points, centres)[1].max() == 0


def test_order_of_arrival_hardly_matters(spark):
    draw = random.Random(4)
    articles = [(str(n), None, "t", " ".join(draw.choices(TOPICS[n % 3], k=draw.randint(2, 30))), "AA") for n in range(150)]
    articles += [("900", None, "t", None, "AA"), ("901", None, "t", "", "AA"), ("902", None, "t", "goal " * 50, "ZZ")]
    dirs = spark.createDataFrame([("AA", 1)], "corpus string, label int")
    kept = spark.createDataFrame(articles, ARTICLES).where("corpus = 'AA'")
    terms = tf_ops.article_terms(kept)
    idf = cut_lineage(tf_ops.idf_table(terms))
    features = cut_lineage(cl.with_vector(tf_ops.dense_weights(terms, idf)))
    points = np.array([r.weights for r in features.collect()])
    full = nearest_of(points, np.array(cl.centres_of(cl.fit_kmeans(features))))[1].sum()
    by_topic = sorted(articles, key=lambda a: (int(a[0]) % 3, a[0]))
    work = tempfile.mkdtemp(prefix="clusters-")
    landing = os.path.join(work, "landing")
    for start in range(0, len(by_topic), 40):
        # Every part repeats some articles of the one before.
        part = by_topic[max(0, start - 10) : start + 40]
        spark.createDataFrame(part, ARTICLES).coalesce(1).write.mode("append").parquet(landing)
        centres = jobs.clusters_job(spark, landing, dirs, idf, work).collect()
        assert sorted(c.cluster for c in centres) == [0, 1, 2]
    assert nearest_of(points, np.array([c.centre for c in centres]))[1].sum() <= 1.05 * full + 1e-6
    assert sum(r.weight for r in spark.read.parquet(os.path.join(work, "clusters", "out", "summary", "batch_id=3")).collect()) == len(points)

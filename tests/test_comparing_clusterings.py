"""Reports on fitted clusterings, recomputed in plain Python from what the jobs write."""

import math
import os
import tempfile
from collections import Counter

import pytest

from tessera.plans import features, models
from tessera.plans.corpus import labelled_corpus


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def pairs(counts):
    return sum(n * (n - 1) / 2 for n in counts.values())


def test_rand_scores_follow_from_the_written_groups(spark, folder):
    out = os.path.join(tempfile.mkdtemp(prefix="clusterings-"), "out")
    rows = {r.model: r for r in models.compare_clusterings(spark, folder, out).collect()}
    assert set(rows) == {"kmeans", "lda", "gmm"}
    n = labelled_corpus(spark, folder).count()
    for model, row in rows.items():
        groups = spark.read.parquet(out).where(f"model = '{model}'").collect()
        assert row.articles == sum(row.sizes) == len(groups) == len({g.id for g in groups}) == n
        assert row.sizes == [sum(g.group == i for g in groups) for i in range(3)]
        labels, clusters = Counter(g.label for g in groups), Counter(g.group for g in groups)
        chance = pairs(labels) * pairs(clusters) / (n * (n - 1) / 2)
        room = (pairs(labels) + pairs(clusters)) / 2 - chance
        score = (pairs(Counter((g.label, g.group) for g in groups)) - chance) / room if room else 1.0
        assert row.adjusted_rand == pytest.approx(score)
    assert sorted((r.id, r.prediction) for r in models.kmeans_assign(spark, folder).collect()) == sorted(
        (g.id, g.group) for g in spark.read.parquet(out).where("model = 'kmeans'").collect()
    )


def test_rand_score_of_known_groupings(spark):
    same = [("same", i % 3, 2 - i % 3) for i in range(9)]
    one = [("single", 0, 0)]
    lumped = [("lumped", i % 2, 0) for i in range(8)]
    found = models.adjusted_rand(spark.createDataFrame(same + one + lumped, "model string, label int, group int")).collect()
    assert {r.model: r.adjusted_rand for r in found} == {"same": 1.0, "single": 1.0, "lumped": 0.0}


def test_new_articles_are_measured_with_the_saved_model(spark, folder):
    out = tempfile.mkdtemp(prefix="clustering-model-")
    got = {r.id: r for r in models.cluster_new_articles(spark, folder, out).collect()}
    listed = {r.corpus for r in spark.read.parquet(f"{folder}/corpus_dirs.parquet").collect() if r.label is None}
    new = {r.id for r in spark.read.parquet(f"{folder}/articles.parquet").collect() if r.corpus in listed}
    assert set(got) == new
    idf = {r.bucket: r.idf for r in spark.read.parquet(f"{out}/idf").collect()}
    centres = [r.centre for r in spark.read.parquet(f"{out}/centres").orderBy("cluster").collect()]
    tf = {i: [0.0] * 20 for i in new}
    for r in features.hashed_tf(spark, folder).collect():
        if r.id in new:
            tf[r.id][r.bucket] = r.tf * idf[r.bucket]
    for i, row in got.items():
        assert row.distances == pytest.approx([math.dist(tf[i], c) for c in centres])
        assert row.prediction == row.distances.index(min(row.distances))


def test_keywords_equal_a_plain_count(spark, folder):
    out = os.path.join(tempfile.mkdtemp(prefix="cluster-words-"), "out")
    got = sorted(tuple(r) for r in models.cluster_keywords(spark, folder, out).collect())
    cluster = {r.id: r.prediction for r in spark.read.parquet(out).collect()}
    words = {r.id: r.filtered for r in features.content_tokens(spark, folder).collect() if r.id in cluster}
    holding = Counter(w for own in words.values() for w in set(own))
    want = []
    for c in set(cluster.values()):
        counts = Counter(w for i, own in words.items() if cluster[i] == c for w in own)
        scored = [(n * math.log((len(cluster) + 1) / (holding[w] + 1)), w, n) for w, n in counts.items()]
        ranked = sorted((-round(s, 6), w, n, s) for s, w, n in scored if s > 0)[:10]
        want += [(c, k, w, n, pytest.approx(s)) for k, (_, w, n, s) in enumerate(ranked, 1)]
    assert got == sorted(want, key=lambda r: r[:2])

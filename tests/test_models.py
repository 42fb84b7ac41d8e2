"""Model invariants: k-means recovers separated clusters, exact silhouettes, mixtures and projections."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import clustering as cl


@pytest.fixture(scope="module")
def clusters(spark):
    df = cl.gaussian_clusters(spark)
    cols = [f"feature{i}" for i in range(1, 21)]
    return df.select("id", "label", F.array(*cols).alias("weights"))


def test_gaussian_clusters_shape(clusters):
    pdf = clusters.toPandas()
    assert len(pdf) == 360
    means = pdf.groupby("label")["weights"].apply(lambda s: float(np.mean(np.stack(s))))
    assert means.round().tolist() == [100.0, 200.0, 300.0]


def test_kmeans_recovers_clusters_and_cost(spark, clusters):
    df = cl.with_vector(cl.fixed_order(clusters))
    centres = cl.centres_of(cl.fit_kmeans(df))
    assigned = cl.assign(df, centres)
    cross = assigned.groupBy("label", "prediction").count().collect()
    assert sorted(r["count"] for r in cross) == [120, 120, 120]
    pdf = assigned.toPandas()
    x = np.stack(pdf.weights)
    c = np.array(centres)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    assert (d.argmin(1) == pdf.prediction).all()
    assert pdf.distance.sum() == pytest.approx(d.min(1).sum(), rel=1e-9)


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    pts = np.vstack([rng.normal(0, 1, (15, 3)), rng.normal(4, 1, (12, 3)), [[9.0, 9.0, 9.0]]])
    pred = [0] * 15 + [1] * 12 + [2]
    df = spark.createDataFrame([(i, [float(v) for v in p], c) for i, (p, c) in enumerate(zip(pts, pred))], "id long, weights array<double>, prediction int")
    got = cl.silhouette(df, 3, 3).first()["silhouette"]
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    pred = np.array(pred)
    s = []
    for i in range(len(pts)):
        own = pred == pred[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, pred == c].mean() for c in set(pred) if c != pred[i])
        s.append((b - a) / max(a, b))
    assert got == pytest.approx(float(np.mean(s)), abs=1e-9)


def test_projection_axes_are_leading_eigenvectors(spark, clusters):
    df = cl.with_vector(clusters)
    out = cl.project(df, cl.fit_pca(df, 2)).toPandas()
    x = np.stack(out.weights)
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    v1, v2 = vecs[:, -1], vecs[:, -2]
    for col, v in (("x", v1), ("y", v2)):
        want = x @ v
        assert min(np.abs(out[col] - want).max(), np.abs(out[col] + want).max()) < 1e-6


def test_gmm_and_lda_invariants(spark, clusters):
    df = cl.with_vector(cl.fixed_order(clusters))
    gmm = cl.fit_gmm(df)
    assert sum(gmm.weights) == pytest.approx(1.0, abs=1e-6)
    lda = cl.fit_lda(df)
    ll, lp = lda.logLikelihood(df), lda.logPerplexity(df)
    total = df.select(F.sum(F.aggregate("weights", F.lit(0.0), lambda a, x: a + x))).first()[0]
    assert ll < 0
    assert lp == pytest.approx(-ll / total, rel=1e-9)

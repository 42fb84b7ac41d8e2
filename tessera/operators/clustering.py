"""Clustering, topic models, mixtures and projections on dense feature arrays.

Model fitting uses Spark MLlib's distributed estimators (k-means, online LDA,
Gaussian mixtures, PCA): each iteration ships model-sized parameters to the
executors and tree-aggregates statistics back. Everything derived from a fitted
model that is exact given the model (assignments, costs, silhouettes, cluster
sizes) is computed here with built-in column expressions over literal model
parameters, which are ``k x d`` numbers and so bounded by the model, not the data.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import LDA, GaussianMixture, KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fixed_order(df: DataFrame, key: str = "id") -> DataFrame:
    """Hash-partition by ``key`` and sort within partitions, so a seeded fit sees the same
    rows in the same order on every run, whatever the upstream plan did."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).sortWithinPartitions(key)


def with_vector(df: DataFrame, array_col: str = "weights", out: str = "features") -> DataFrame:
    """Add an MLlib vector column built JVM-side from a dense ``array<double>``."""
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def fit_kmeans(df: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 20, tol: float = 1e-4):
    """Fit k-means (Euclidean, k-means|| start) on the ``features`` vector column."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features").fit(df)


def centres_of(model) -> list[list[float]]:
    return [list(map(float, c)) for c in model.clusterCenters()]


def squared_distance(weights: Column, centre: list[float]) -> Column:
    """Squared Euclidean distance between an array column and a literal point."""
    point = F.array(*[F.lit(float(v)) for v in centre])
    return F.aggregate(
        F.zip_with(weights, point, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )


def nearest(weights: Column, centres: list[list[float]]) -> tuple[Column, Column]:
    """``(index, squared distance)`` of the nearest centre; ties go to the smaller index."""
    dists = F.array(*[squared_distance(weights, c) for c in centres])
    best = F.array_min(dists)
    return (F.array_position(dists, best) - F.lit(1)).cast("int"), best


def assign(df: DataFrame, centres: list[list[float]], weights: str = "weights") -> DataFrame:
    """Add ``prediction`` and ``distance`` (squared) to the nearest of ``centres``."""
    idx, dist = nearest(F.col(weights), centres)
    return df.withColumn("prediction", idx).withColumn("distance", dist)


def silhouette(assigned: DataFrame, k: int, dims: int, weights: str = "weights") -> DataFrame:
    """One-row mean silhouette with squared Euclidean distance.

    The mean squared distance from ``x`` to the members of cluster ``c`` is
    ``(n_c |x|^2 - 2 x . S_c + Q_c) / n_c`` with ``n_c`` members, vector sum ``S_c``
    and sum of squared norms ``Q_c``; for ``x``'s own cluster the divisor is
    ``n_c - 1`` (``x``'s distance to itself is 0). The per-cluster sums are ``k``
    aggregate rows, so no pair of articles is ever formed.
    """
    w = F.col(weights)
    stats = (
        assigned.groupBy("prediction")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(w.getItem(i)) for i in range(dims)]).alias("s"),
            F.sum(F.aggregate(w, F.lit(0.0), lambda acc, x: acc + x * x)).alias("q"),
        )
        .collect()
    )
    by_cluster = {r["prediction"]: (r["n"], [float(v) for v in r["s"]], float(r["q"])) for r in stats}
    norm2 = F.aggregate(w, F.lit(0.0), lambda acc, x: acc + x * x)
    totals = {}
    for c, (n, s, q) in by_cluster.items():
        dot = F.aggregate(
            F.zip_with(w, F.array(*[F.lit(v) for v in s]), lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
        )
        totals[c] = (n, F.lit(float(n)) * norm2 - F.lit(2.0) * dot + F.lit(q))
    pred = F.col("prediction")
    a = F.lit(None).cast("double")
    own_n = F.lit(None).cast("long")
    for c, (n, total) in totals.items():
        a = F.when(pred == F.lit(c), total / F.lit(float(max(n - 1, 1)))).otherwise(a)
        own_n = F.when(pred == F.lit(c), F.lit(n)).otherwise(own_n)
    b = F.lit(None).cast("double")
    for c, (n, total) in totals.items():
        other = F.when(pred != F.lit(c), total / F.lit(float(n)))
        b = F.when(b.isNull(), other).otherwise(F.when(other.isNull(), b).otherwise(F.least(b, other)))
    a_col, b_col = F.greatest(a, F.lit(0.0)), F.greatest(b, F.lit(0.0))
    denom = F.greatest(a_col, b_col)
    s = (
        F.when((own_n <= F.lit(1)) | b_col.isNull(), F.lit(0.0))
        .when(denom == F.lit(0.0), F.lit(0.0))
        .otherwise((b_col - a_col) / denom)
    )
    return assigned.select(s.alias("s")).agg(F.coalesce(F.avg("s"), F.lit(0.0)).alias("silhouette"))


def fit_lda(df: DataFrame, k: int = 3, max_iter: int = 10, seed: int = 1, subsampling_rate: float = 0.05):
    """Online variational LDA on the ``features`` vector column (weights used as counts)."""
    return LDA(
        k=k,
        maxIter=max_iter,
        seed=seed,
        optimizer="online",
        subsamplingRate=subsampling_rate,
        featuresCol="features",
    ).fit(df)


def fit_gmm(df: DataFrame, k: int = 3, max_iter: int = 100, tol: float = 0.01, seed: int = 538009335):
    """Full-covariance Gaussian mixture fitted by EM on the ``features`` vector column."""
    return GaussianMixture(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="features").fit(df)


def fit_pca(df: DataFrame, k: int = 2):
    """Principal axes of the ``features`` column (covariance of centred data, top ``k``)."""
    return PCA(k=k, inputCol="features", outputCol="projected").fit(df)


def project(df: DataFrame, model, cols=("x", "y")) -> DataFrame:
    """Project the uncentred ``features`` onto the fitted axes."""
    out = model.transform(df).withColumn("_p", vector_to_array("projected"))
    for i, c in enumerate(cols):
        out = out.withColumn(c, F.col("_p").getItem(i))
    return out.drop("_p", "projected")


def normal_draw(seed: int, dim: int) -> Column:
    """A standard normal draw for column ``id``, the same under any partitioning (Box-Muller over hashes)."""

    def uniform(salt: int) -> Column:
        h = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("id"), F.lit(dim)), F.lit(2**52))
        return (h.cast("double") + F.lit(0.5)) / F.lit(float(2**52))

    return F.sqrt(F.lit(-2.0) * F.log(uniform(1))) * F.cos(F.lit(2.0 * math.pi) * uniform(2))


def draw_clusters(specs: DataFrame, dims: int = 20, seed: int = 7, block: int = 100_000) -> DataFrame:
    """``(id, feature1..featureD, label)``: the points that each ``(cluster_id, centre, points)`` row asks for.

    Every feature is normal around the cluster's centre with variance 1. Ids count through
    from 1 in order of ``cluster_id``. Large clusters are drawn in blocks, by many tasks.
    """
    earlier = Window.orderBy("cluster_id").rowsBetween(Window.unboundedPreceding, -1)
    wanted = specs.where("points > 0").select(
        F.col("cluster_id").cast("long").alias("label"),
        F.col("centre").cast("double").alias("centre"),
        F.col("points").cast("long").alias("points"),
        F.coalesce(F.sum(F.col("points").cast("long")).over(earlier), F.lit(0)).alias("before"),
    )
    blocks = wanted.withColumn("start", F.explode(F.expr(f"sequence(1L, points, {block}L)"))).repartition("label", "start")
    ids = blocks.select("label", "centre", F.explode(F.expr(f"sequence(before + start, before + least(points, start + {block - 1}))")).alias("id"))
    return ids.select("id", *[(F.col("centre") + normal_draw(seed, d)).alias(f"feature{d + 1}") for d in range(dims)], "label")


def gaussian_clusters(
    spark, clusters: int = 3, per_cluster: int = 120, dims: int = 20, spacing: float = 100.0, seed: int = 7
) -> DataFrame:
    """Synthetic well-separated clusters: ``(id, label, feature1..featureD)``.

    Cluster ``c`` (1-based) has mean ``c * spacing`` on every axis and unit variance.
    Normal draws come from Box-Muller over hashes of ``(seed, id, dim)``, so the table
    is the same under any partitioning.
    """
    rows = spark.range(clusters * per_cluster).select(
        F.col("id"), (F.floor(F.col("id") / F.lit(per_cluster)) + F.lit(1)).cast("int").alias("label")
    )
    feats = [
        (F.col("label").cast("double") * F.lit(spacing) + normal_draw(seed, d)).alias(f"feature{d + 1}") for d in range(dims)
    ]
    return rows.select("id", "label", *feats)

"""The map keeps neighbours together and places every vector."""

import os

import numpy as np

from tessera.operators.neighbour_map import neighbour_map, squared_distances
from tessera.plans import models


def kept_share(vectors, places, k=10):
    """The share of each distinct vector's ``k`` nearest others that are also among its nearest on the map."""
    _, first = np.unique(vectors, axis=0, return_index=True)

    def nearest(points):
        distances = squared_distances(points, points)
        np.fill_diagonal(distances, np.inf)
        return np.argsort(distances, axis=1)[:, :k]

    pairs = zip(nearest(vectors[first]), nearest(places[first]))
    return float(np.mean([len(set(a) & set(b)) / k for a, b in pairs]))


def table(spark, vectors):
    return spark.createDataFrame([(str(n), 1, [float(x) for x in v]) for n, v in enumerate(vectors)], "id string, label int, weights array<double>")


def test_neighbours_stay_near_even_between_landmarks(spark):
    draw = np.random.default_rng(3)
    vectors = np.concatenate([draw.normal(centre, 1.0, (60, 8)) for centre in draw.normal(0, 9, (10, 8))])
    axes = np.linalg.svd(vectors - vectors.mean(0), full_matrices=False)[2][:2]
    plain = kept_share(vectors, vectors @ axes.T)
    for landmarks, gain in ((1000, 1.5), (300, 1.1)):
        rows = sorted(neighbour_map(table(spark, vectors), landmarks=landmarks).collect(), key=lambda r: int(r.id))
        assert kept_share(vectors, np.array([(r.x, r.y) for r in rows])) > gain * plain


def test_few_and_equal_vectors(spark):
    assert neighbour_map(table(spark, [])).count() == 0
    for vectors in ([[1, 2]], [[0, 0]] * 3, [[0, 0], [1, 1], [0, 0]], [[0, 0], [1, 1], [2, 2]], [[0], [1], [2], [5]]):
        rows = neighbour_map(table(spark, vectors)).collect()
        places = {tuple(vectors[int(r.id)]): (r.x, r.y) for r in rows}
        assert len(rows) == len(vectors) and np.isfinite([(r.x, r.y) for r in rows]).all()
        assert all(places[tuple(vectors[int(r.id)])] == (r.x, r.y) for r in rows)
        assert len(set(places.values())) == len(places)


def test_every_labelled_article_has_a_place(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        placed = {r.id: r.label for r in models.article_map(spark, data_dir).where("NOT isnan(x) AND NOT isnan(y)").collect()}
        assert placed == {r.id: r.label for r in models.projection_2d(spark, data_dir).collect()}

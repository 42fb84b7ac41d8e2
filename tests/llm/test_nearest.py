"""Nearest neighbours against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.nearest import nearest_neighbours
from tessera.llm.partitions import balanced_parts, neighbour_graph


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in vectors]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, part int")


def exact(vectors, query, k):
    own = dict(vectors)[query]
    scores = [(-float(np.dot(np.float32(own).astype(float), np.float32(v).astype(float))), i) for i, v in vectors if i != query]
    return sorted((round(s, 9), i) for s, i in scores)[:k]


def test_small_tables_are_exact_and_bad_vectors_left_out(spark):
    rng = np.random.default_rng(1)
    good = [(i, rng.standard_normal(8)) for i in range(30)]
    good += [(100 + i, good[3][1]) for i in range(4)]
    bad = [(200, None), (220, [0.0] * 8), (221, [None] + [1.0] * 7), (222, [float("nan")] * 8), (223, [float("inf")] * 8), (240, [1.0]), (241, [])]
    rows = nearest_neighbours(table(spark, good + bad), F.col("vec_id") % 20 == 0, k=6).collect()
    assert {r.query_id for r in rows} == {0, 20, 100}
    for query in (0, 20, 100):
        got = sorted((r["rank"], round(-r.score, 9), r.vec_id) for r in rows if r.query_id == query)
        assert [g[0] for g in got] == list(range(1, 7))
        assert [g[1:] for g in got] == exact(good, query, 6)


def test_fewer_candidates_than_wanted(spark):
    rows = nearest_neighbours(table(spark, [(0, [1, 2]), (1, [1, 0]), (2, [0, 1])]), F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in rows] == [(1, 2, 2.0), (2, 1, 1.0)]
    assert nearest_neighbours(table(spark, []), F.lit(True)).collect() == []


@pytest.mark.parametrize("scale", [0.3, 1.0])
def test_recall_with_learned_parts(spark, scale):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    vectors = [(i, centres[i % 12] + scale * rng.standard_normal(16)) for i in range(3000)]
    rows = nearest_neighbours(table(spark, vectors), F.col("vec_id") % 50 == 0, k=10).collect()
    found = {(r.query_id, r.vec_id) for r in rows}
    want = {(q, i) for q in range(0, 3000, 50) for _, i in exact(vectors, q, 10)}
    assert len(rows) == 600
    assert len(found & want) >= 0.9 * len(want)


def test_parts_are_balanced_and_follow_the_graph():
    rng = np.random.default_rng(3)
    points = np.repeat(np.eye(4, 8), 100, axis=0) + 0.1 * rng.standard_normal((400, 8))
    part = balanced_parts(neighbour_graph(points), 2)
    assert np.bincount(part).tolist() == [100] * 4
    assert all(np.bincount(part[i : i + 100]).max() >= 95 for i in range(0, 400, 100))


def test_a_repeated_query_row_is_asked_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)] + [(0, [0.0, 1.0])] * 3
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, F.col("vec_id") == 0, k=7).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(k + 1, k + 1) for k in range(7)]

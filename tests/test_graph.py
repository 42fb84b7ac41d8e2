"""PageRank, components, triangles and weights on small graphs with known answers."""

import numpy as np
import pytest

from tessera.operators import graph as g

TINY_EDGES = [(1, 2), (1, 3), (2, 3), (3, 4), (5, 6)]
TINY_RANKS = {1: 0.538017, 2: 0.766674, 3: 1.418348, 4: 1.743612, 5: 0.538017, 6: 0.995332}


def frames(spark, edges, vertices=None):
    vs = sorted(vertices or {v for e in edges for v in e})
    v = spark.createDataFrame([(x,) for x in vs], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    return v, e


def test_pagerank_tiny(spark):
    v, e = frames(spark, TINY_EDGES)
    got = {r["id"]: r["pagerank"] for r in g.pagerank(v, e).collect()}
    for k, want in TINY_RANKS.items():
        assert got[k] == pytest.approx(want, abs=1e-6)
    assert sum(got.values()) == pytest.approx(6.0)


def test_pagerank_hot_split_is_exact(spark):
    rng = np.random.default_rng(1)
    edges = sorted({(0, int(x)) for x in rng.integers(1, 60, 50)} | {(int(a), int(b)) for a, b in rng.integers(1, 60, (80, 2)) if a < b})
    v, e = frames(spark, edges, set(range(60)))
    plain = {r["id"]: r["pagerank"] for r in g.pagerank(v, e).collect()}
    split = {r["id"]: r["pagerank"] for r in g.pagerank(v, e, hot_degree=3, max_broadcast_vertices=0).collect()}
    for k in plain:
        assert split[k] == pytest.approx(plain[k], abs=1e-12)


def test_components_and_triangles_tiny(spark):
    v, e = frames(spark, TINY_EDGES, {1, 2, 3, 4, 5, 6, 7})
    comps = {r["id"]: r["component"] for r in g.connected_components(v, e).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7}
    for method in ("sparse", "dense"):
        tri = {r["id"]: r["count"] for r in g.triangle_counts(v, e, method=method).collect()}
        assert tri == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0}
    weights = {(r["src"], r["dst"]): r["weight"] for r in g.transition_weights(e).collect()}
    assert weights[(1, 2)] == 0.5 and weights[(3, 4)] == 1.0


def test_components_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(5, i) for i in range(300, 340)] + [(339, 100)]
    v, e = frames(spark, chain + hub + [(900, 901)])
    comps = {r["id"]: r["component"] for r in g.connected_components(v, e).collect()}
    assert {comps[x] for x in range(100, 161)} == {5}
    assert comps[901] == 900


def test_triangles_match_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 40
    adj = np.triu(rng.random((n, n)) < 0.3, 1)
    edges = [(int(a), int(b)) for a, b in zip(*np.nonzero(adj))]
    und = (adj | adj.T).astype(float)
    want = np.diag(und @ und @ und) / 2
    v, e = frames(spark, edges, set(range(n)))
    for method in ("sparse", "dense"):
        got = {r["id"]: r["count"] for r in g.triangle_counts(v, e, method=method).collect()}
        assert all(got[i] == int(round(want[i])) for i in range(n))


def test_clean_edges(spark):
    raw = spark.createDataFrame([(1, 2), (2, 1), (1, 2), (3, 3), (4, None), (7, 5)], "source long, target long")
    got = sorted(tuple(r) for r in g.clean_edges(raw).collect())
    assert got == [(1, 2), (5, 7)]

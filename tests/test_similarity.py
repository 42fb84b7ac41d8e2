"""Tiled all-pairs similarity against a brute-force product, dense and sparse."""

import os

import numpy as np
import pytest

from tessera.operators import similarity as sim


def brute(ids, mat, threshold):
    out = {}
    for i in range(len(ids)):
        for j in range(i + 1, len(ids)):
            s = float(mat[i] @ mat[j])
            if threshold is None or s > threshold:
                a, b = sorted([ids[i], ids[j]])
                out[(a, b)] = s
    return out


def unit_rows(rng, n, d, zeros=2):
    m = rng.random((n, d)) ** 3
    m[:zeros] = 0.0
    m[zeros:zeros + 3] = m[zeros + 3]
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    return np.where(norms > 0, m / np.where(norms > 0, norms, 1), 0)


@pytest.mark.parametrize("threshold,block_rows", [(None, 7), (0.8, 5), (0.95, 1000)])
def test_dense_pairs_match_brute_force(spark, threshold, block_rows):
    rng = np.random.default_rng(3)
    ids = [str(i) for i in range(1, 31)]
    mat = unit_rows(rng, len(ids), 6)
    df = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in zip(ids, mat)], "id string, vector array<double>")
    got = {(r["src"], r["dst"]): r["relationship"] for r in sim.all_pairs(df, threshold, 6, block_rows=block_rows).collect()}
    want = brute(ids, mat, threshold)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
    assert ("10", "9") in got or threshold is not None


def test_sparse_pairs_match_dense(spark):
    rng = np.random.default_rng(5)
    ids = [f"a{i}" for i in range(25)]
    mat = unit_rows(rng, len(ids), 40, zeros=0) * (rng.random((25, 40)) > 0.6)
    norms = np.linalg.norm(mat, axis=1, keepdims=True)
    mat = np.where(norms > 0, mat / np.where(norms > 0, norms, 1), 0)
    rows = []
    for i, row in zip(ids, mat):
        nz = np.nonzero(row)[0]
        rows.append((i, [int(x) for x in nz], [float(row[x]) for x in nz]))
    df = spark.createDataFrame(rows, "id string, indices array<int>, values array<double>")
    got = {(r["src"], r["dst"]): r["relationship"] for r in sim.all_pairs(df, 0.3, 40, block_rows=6, sparse=True).collect()}
    want = brute(ids, mat, 0.3)
    assert set(got) == set(want)


def test_lsh_finds_most_similar_articles_and_no_others(spark, data_root):
    from tessera.plans import similarity as plans

    path = os.path.join(data_root, "sf0.01")
    exact = {(r.src, r.dst): r.relationship for r in plans.wide_hash_similarity_edges(spark, path).collect()}
    found = {(r.src, r.dst): r.relationship for r in plans.approx_similarity_edges(spark, path).collect()}
    assert set(found) <= set(exact)
    assert len(found) >= 0.9 * len(exact) > 0
    assert all(abs(exact[pair] - score) < 1e-9 for pair, score in found.items())


def test_vectors_go_to_no_more_tiles_in_a_larger_table():
    assert sim.block_count(20_000, None, 12) == sim.block_count(800_000, None, 12) < 16
    assert sim.block_count(10_000_000, None, 12) * sim.MOST_BLOCK_ROWS >= 10_000_000


def test_nearest_and_pairs_over_several_patches(spark, monkeypatch):
    monkeypatch.setattr(sim, "PATCH_ROWS", (4, 8))
    rng = np.random.default_rng(9)
    ids = [str(i) for i in range(1, 41)]
    mat = unit_rows(rng, len(ids), 6, zeros=0)
    df = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in zip(ids, mat)], "id string, vector array<double>")
    want = brute(ids, mat, 0.8)
    rows = sim.all_pairs(df, 0.8, 6, block_rows=25).collect()
    assert len(rows) == len(want) and {(r.src, r.dst) for r in rows} == set(want)
    near = {(r.id, r.position): r.related for r in sim.nearest_by_cosine(df, 3, 6, block_rows=25).collect()}
    for i, own in enumerate(ids):
        others = sorted((-round(float(mat[i] @ mat[j]), 6), other) for j, other in enumerate(ids) if j != i)
        assert [near[own, p] for p in (1, 2, 3)] == [other for _, other in others[:3]]


def test_only_likely_neighbours_are_scored_in_double_precision(monkeypatch):
    scored, exact = [], sim._exact_scores
    monkeypatch.setattr(sim, "_exact_scores", lambda a, b, row, col: (scored.append(len(row)), exact(a, b, row, col))[1])
    mat = unit_rows(np.random.default_rng(4), 600, 12, zeros=0)
    a, b = mat[:100], mat[100:]
    row, col, score, rounded = sim._nearest(a, b, a.astype(np.float32) @ b.astype(np.float32).T, 3, np.zeros(100))
    want = np.round(a @ b.T, 6)
    assert col.reshape(100, 3).tolist() == [sorted(range(500), key=lambda j: (-line[j], j))[:3] for line in want]
    assert np.allclose(score, (a @ b.T)[row, col], rtol=0, atol=1e-12) and (rounded == want[row, col]).all()
    assert sum(scored) < 0.02 * want.size


def test_neighbours_too_close_for_single_precision_keep_their_order():
    cosines = np.array([0.90000049, 0.90000051, 0.90000049])
    b = np.stack([cosines, np.sqrt(1 - cosines**2)], axis=1)
    a = np.array([[1.0, 0.0]])
    _, col, _, rounded = sim._nearest(a, b, a.astype(np.float32) @ b.astype(np.float32).T, 2, np.zeros(1))
    assert col.tolist() == [1, 0] and rounded.tolist() == [0.900001, 0.9]


def sparse_frame(spark, ids, mat):
    rows = [(i, [int(x) for x in np.nonzero(row)[0]], [float(x) for x in row[np.nonzero(row)]]) for i, row in zip(ids, mat)]
    return spark.createDataFrame(rows, "id string, indices array<int>, values array<double>")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_listed_pairs_do_not_multiply_the_vectors(spark):
    ids = [str(i) for i in range(1, 41)]
    mat = unit_rows(np.random.default_rng(2), len(ids), 6, zeros=0)
    dense = spark.createDataFrame([(i, row.tolist()) for i, row in zip(ids, mat)], "id string, vector array<double>")
    for df in (sim.all_pairs(dense, 0.8, 6, block_rows=5), sim.all_pairs(sparse_frame(spark, ids, mat), 0.8, 6, block_rows=5, sparse=True)):
        assert "Generate" not in plan_of(df)
        assert df.count() == len(brute(ids, mat, 0.8))


def test_neighbours_do_not_multiply_the_vectors(spark):
    ids = [str(i) for i in range(1, 41)]
    mat = unit_rows(np.random.default_rng(2), len(ids), 6, zeros=0)
    dense = spark.createDataFrame([(i, row.tolist()) for i, row in zip(ids, mat)], "id string, vector array<double>")
    near = sim.nearest_by_cosine(dense, 3, 6, block_rows=5)
    assert "Generate" not in plan_of(near)
    # Each task keeps its best rows before they are sent to be ranked.
    assert "Partial" in plan_of(near)
    assert near.count() == 3 * len(ids)


def test_tables_are_read_for_several_blocks_at_once(spark):
    ids = [str(i) for i in range(1, 81)]
    mat = unit_rows(np.random.default_rng(2), len(ids), 6, zeros=0)
    dense = spark.createDataFrame([(i, row.tolist()) for i, row in zip(ids, mat)], "id string, vector array<double>")
    pairs = sim.block_pairs(dense, ["vector"], 20, (3, 1))
    assert pairs.rdd.getNumPartitions() <= 3
    numbers = sorted((r.lo, r.hi) for r in pairs.select("lo", "hi").collect())
    own = sorted({lo for lo, _ in numbers})
    assert numbers == [(lo, hi) for lo in own for hi in own]

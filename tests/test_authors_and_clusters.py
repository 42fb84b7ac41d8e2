"""Author ranking against a plain loop, and the laws of drawn clusters."""

import os
from collections import defaultdict

import numpy as np
import pytest

from tessera.operators.clustering import draw_clusters
from tessera.plans.messages import influential_authors
from tessera.plans.models import gaussian_clusters


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_authors_equal_a_plain_loop(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    first = {}
    for r in spark.read.parquet(f"{path}/tweets.parquet").select("received_at", "tweet_id", "user_id", "retweet_of").collect():
        if r.tweet_id not in first or r.received_at < first[r.tweet_id].received_at:
            first[r.tweet_id] = r
    edges = defaultdict(set)
    for r in first.values():
        if r.retweet_of in first and first[r.retweet_of].user_id != r.user_id:
            edges[r.user_id].add(first[r.retweet_of].user_id)
    rank = {r.user_id: 1.0 for r in first.values()}
    for _ in range(10):
        gained = defaultdict(float)
        for a, others in edges.items():
            for b in others:
                gained[b] += rank[a] / len(others)
        rank = {v: 0.15 + 0.85 * gained[v] for v in rank}
    scale = len(rank) / sum(rank.values())
    got = {r.user_id: r for r in influential_authors(spark, path).collect()}
    assert set(got) == set(rank)
    for user, value in rank.items():
        assert got[user].pagerank == pytest.approx(value * scale, abs=1e-9)
        assert got[user].retweeters == sum(user in others for others in edges.values())


def test_clusters_follow_their_specs(spark, data_root):
    rows = gaussian_clusters(spark, os.path.join(data_root, "sf0.001")).toPandas().sort_values("id")
    assert rows["id"].tolist() == list(range(1, 361))
    assert rows["label"].tolist() == [c for c in (1, 2, 3) for _ in range(120)]
    for label, points in rows.groupby("label"):
        features = points.drop(columns=["id", "label"]).to_numpy()
        assert features.shape == (120, 20)
        assert np.abs(features - 100 * label).max() < 8
        assert np.abs(features.mean(axis=0) - 100 * label).max() < 6 / 120**0.5
        assert np.abs(features.var(axis=0) - 1).max() < 10 / 120**0.5


def test_blocks_and_empty_clusters(spark):
    specs = spark.createDataFrame([(5, 10, 7), (2, 0, 4), (3, 1, 0), (4, 1, -2)], "cluster_id long, centre int, points int")
    rows = sorted((r.id, r.label) for r in draw_clusters(specs, dims=2, block=3).collect())
    assert rows == [(i, 2 if i <= 4 else 5) for i in range(1, 12)]
    assert draw_clusters(specs.limit(0)).collect() == []

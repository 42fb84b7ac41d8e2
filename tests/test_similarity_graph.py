"""Measures taken from the vectors of a similarity graph against those of its edges, listed by brute force."""

import numpy as np
import pytest

from tessera.operators import graph as g
from tessera.operators import similarity as sim
from tessera.plans import similarity as plans


def by_idx(df):
    return [tuple(r)[1:] for r in sorted(df.collect(), key=lambda r: r.idx)]


def test_no_edge_is_a_row(spark, small_dir, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("edges were listed")

    monkeypatch.setattr(sim, "all_pairs", refuse)
    articles = plans.article_ids(spark, small_dir).count()
    for query in (plans.graph_vertices, plans.vertex_report):
        assert query(spark, small_dir).count() == articles


def test_articles_without_words(spark, tmp_path):
    spark.createDataFrame([("1", "u", "t", None, "c"), ("2", "u", "t", "", "c")], "id string, url string, title string, text string, corpus string").write.parquet(f"{tmp_path}/articles.parquet")
    assert sorted(map(tuple, plans.vertex_report(spark, str(tmp_path)).collect())) == [("1", 1.0, "1"), ("2", 1.0, "2")]
    assert {r["count"] for r in plans.triangle_counts(spark, str(tmp_path)).collect()} == {0}

"""The files that exporting queries write: headers, rows and order; existing files are never replaced."""

import csv
import glob
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from tessera.plans import models, similarity
from tessera.streaming.io import batch_folder, latest_batch, write_batch


def read_files(folder):
    """``(header, rows)`` over all part files in order of their names; each has the header."""
    headers, rows = set(), []
    for path in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(path, newline="") as file:
            header, *found = list(csv.reader(file)) or [()]
        if header:
            headers.add(tuple(header))
        rows += found
    assert len(headers) == 1
    return headers.pop(), rows


def test_clustering_files(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    articles = models.clustering_export(spark, small_dir, out).count()
    weights = tuple(f"w{i}" for i in range(20))
    for name, last in (("truth", "label"), ("prediction", "prediction")):
        header, rows = read_files(f"{out}/{name}")
        assert header == ("id", *weights, last) and len(rows) == articles
    header, rows = read_files(f"{out}/synthetic")
    drawn = models.gaussian_clusters(spark, small_dir)
    assert header == tuple(drawn.columns) and len(rows) == drawn.count()


@pytest.mark.parametrize("query", [similarity.graph_export])
def test_graph_files(spark, small_dir, query):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    nodes = query(spark, small_dir, out).collect()
    header, rows = read_files(f"{out}/nodes")
    assert header == ("ID", "PageRank", "Component") and sorted(int(r[0]) for r in rows) == sorted(n.ID for n in nodes)
    header, rows = read_files(f"{out}/edges")
    edges = [(int(a), int(b)) for a, b in rows]
    assert header == ("source", "target") and edges == sorted(edges) and edges
    with pytest.raises(AnalysisException):
        query(spark, small_dir, out)


def test_a_replayed_batch_keeps_what_it_published(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="batches-"), "sink")
    write_batch(spark.range(3), root, 0)
    write_batch(spark.range(5), root, 0)
    write_batch(spark.range(7), root, 1)
    assert spark.read.parquet(batch_folder(root, 0)).count() == 3 and latest_batch(spark, root).count() == 7
    assert spark.read.parquet(root).count() == 10

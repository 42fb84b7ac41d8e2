"""Components kept up to date as edges land equal those of all edges so far."""

import os
import random
import tempfile
from collections import Counter

from tessera.operators import graph as g
from tessera.sources.schemas import LINK_EDGES
from tessera.streaming import jobs


def whole(spark, edges):
    clean = g.clean_edges(spark.createDataFrame(edges, LINK_EDGES)).toDF("src", "dst")
    found = g.connected_components(g.edge_vertices(clean), clean).collect()
    return sorted(Counter(r.component for r in found).items())


def test_each_drop_equals_a_full_run(spark):
    draw = random.Random(4)
    edges = [(draw.randrange(80), draw.randrange(80)) for _ in range(45)] + [(7, None), (5, 5), (90, 90)]
    edges += [(100 + i, 101 + i) for i in range(12)] + [(3, 100)]
    draw.shuffle(edges)
    work = tempfile.mkdtemp(prefix="components-")
    landing, drops = os.path.join(work, "landing"), [edges[:20], edges[20:21], edges[21:]]
    for k, drop in enumerate([*drops, drops[0]]):
        spark.createDataFrame([e[:: 1 if k % 2 else -1] if None not in e else e for e in drop], LINK_EDGES).coalesce(1).write.mode("append").parquet(landing)
        got = sorted((r.component, r.vertices) for r in jobs.components_job(spark, landing, work).collect())
        assert got == whole(spark, edges[: sum(map(len, drops[: k + 1]))])


def test_without_edges(spark):
    work = tempfile.mkdtemp(prefix="components-")
    os.makedirs(os.path.join(work, "landing"))
    assert jobs.components_job(spark, os.path.join(work, "landing"), work).collect() == []

"""Graph analytics on DataFrames: degrees, transition weights, PageRank, components, triangles.

A graph is a vertex DataFrame ``(id)`` and an edge DataFrame ``(src, dst)``. Ids
may be strings or integers; they are compared in their own type (strings by code
point). Edges are expected to be distinct and loop-free (see :func:`clean_edges`).

Scale notes:

* PageRank joins ranks to edges once per round. Edges of ordinary sources are
  hash-partitioned by source once and checkpointed, so each round shuffles only
  the per-destination contributions (partially aggregated on the map side). The
  few "hot" sources whose out-degree would make one task dominate are split off;
  their ranks, at most ``edges / hot_degree`` rows, are broadcast to their edges,
  which stay spread over all tasks.
* Connected components use the large-star / small-star rounds of Kiveris et al.
  (2014): O(log^2 n) rounds even on long chains, each a handful of joins and
  ``min`` aggregations, with a checkpoint per round.
* Triangles on sparse graphs are counted on edges oriented from lower to higher
  (degree, id): each vertex keeps at most O(sqrt(E)) out-neighbours, and each
  triangle is found once, at its lowest edge, by intersecting two sorted neighbour
  arrays. No wedge is ever a row. Dense graphs instead use tiled products of 0/1
  adjacency blocks, one matrix product per task.
* Per-vertex tables (ranks, component minima) are broadcast only when the vertex
  count is checked to be at most ``MAX_BROADCAST_VERTICES``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tessera.functions.shipping import ship_by_value
from tessera.operators.similarity import scatter_rows
from tessera.session import broadcast_if_bounded, bucketed_table, cut_lineage

ship_by_value(__name__)

#: Per-vertex tables (ranks, out-degrees, component minima) up to this many rows are broadcast.
MAX_BROADCAST_VERTICES = 1_000_000


def clean_edges(edges: DataFrame, a: str = "source", b: str = "target") -> DataFrame:
    """Distinct undirected edges oriented from the smaller to the larger id.

    Rows with a null end and self-loops are dropped; ``(x, y)`` and ``(y, x)`` are one
    edge; repeats count once. Returns ``(a, b)`` with ``a < b``.
    """
    return (
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.least(a, b).alias(a), F.greatest(a, b).alias(b))
        .distinct()
    )


def edge_vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id)``: every id at either end of an edge."""
    return edges.select(F.col(src).alias("id")).union(edges.select(F.col(dst).alias("id"))).distinct()


def degrees(vertices: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, out_degree, in_degree)`` for every vertex; isolated ones get 0 and 0."""
    out_d = edges.groupBy(F.col(src).alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = edges.groupBy(F.col(dst).alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (
        vertices.select("id")
        .join(out_d, "id", "left")
        .join(in_d, "id", "left")
        .select(
            "id",
            F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
        )
    )


def transition_weights(
    edges: DataFrame, src: str = "src", dst: str = "dst", max_broadcast_vertices: int | None = None
) -> DataFrame:
    """``(src, dst, weight)`` with ``weight = 1 / out-degree(src)``.

    The out-degree is a partially aggregated count (one row per source). When that
    table is checked to hold at most ``max_broadcast_vertices`` rows it is broadcast,
    so a hub's edges never gather in one task; otherwise it is stored, and adaptive
    execution splits a hot source's rows in the join of the two shuffled tables.
    """
    bound = MAX_BROADCAST_VERTICES if max_broadcast_vertices is None else max_broadcast_vertices
    out_d = cut_lineage(edges.groupBy(src).agg(F.count(F.lit(1)).alias("_out")))
    out_d = broadcast_if_bounded(out_d, bound)
    return edges.join(out_d, src).select(src, dst, (F.lit(1.0) / F.col("_out")).alias("weight"))


def symmetric_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each edge followed both ways, as distinct ``(src, dst)`` pairs."""
    return (
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .union(edges.select(F.col(dst).alias("src"), F.col(src).alias("dst")))
        .distinct()
    )


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    iterations: int = 10,
    reset: float = 0.15,
    hot_degree: int | None = None,
    max_broadcast_vertices: int = MAX_BROADCAST_VERTICES,
    checkpoint_every: int = 3,
) -> DataFrame:
    """``(id, pagerank)`` by fixed-round PageRank.

    Every vertex starts at 1; each round sets ``r(v) = reset + (1 - reset) * sum over
    u -> v of r(u) / out(u)``; rank held by vertices without out-edges is not
    redistributed. The result is scaled once so the ranks sum to the vertex count.
    ``edges`` are ``(src, dst)`` pairs, distinct.

    When the vertex count is at most ``max_broadcast_vertices`` (checked), the rank
    table is broadcast each round and the edges are scanned in place, with a
    checkpoint every ``checkpoint_every`` rounds. Otherwise the edges are written
    once as a table bucketed by source, hot sources are split off and their ranks
    broadcast, and each round's ranks are written bucketed by id, so every round's
    join reads both sides in place without an exchange.
    """
    spark = vertices.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.select("src", "dst")
    # Stored, since a join straight on an aggregate can't split a hot source's edges.
    out_d = cut_lineage(edges.groupBy("src").agg(F.count(F.lit(1)).alias("out")))
    weighted = edges.join(out_d, "src").select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w"))
    verts = cut_lineage(vertices.select("id").distinct().repartition(parts, "id"))
    n_vertices = verts.count()
    small = n_vertices <= max_broadcast_vertices

    if small:
        all_edges = cut_lineage(weighted)
    else:
        n_edges = edges.count()
        threshold = hot_degree or max(1000, math.ceil(n_edges / 1000))
        # At most n_edges / threshold sources can reach the threshold: a proven bound.
        hot = cut_lineage(out_d.where(F.col("out") >= threshold).select("src"))
        cold_edges = bucketed_table(weighted.join(F.broadcast(hot), "src", "left_anti"), "src", parts, "edges")
        hot_edges = cut_lineage(weighted.join(F.broadcast(hot), "src", "left_semi"))
        verts = bucketed_table(verts, "id", parts, "vertices")

    ranks = verts.select("id", F.lit(1.0).alias("rank"))
    for round_no in range(1, iterations + 1):
        if small:
            contrib_rows = all_edges.join(F.broadcast(ranks), all_edges["src"] == ranks["id"]).select(
                "dst", (F.col("rank") * F.col("w")).alias("c")
            )
        else:
            cold = cold_edges.join(ranks, cold_edges["src"] == ranks["id"]).select(
                "dst", (F.col("rank") * F.col("w")).alias("c")
            )
            hot_ranks = ranks.join(F.broadcast(hot), ranks["id"] == hot["src"], "left_semi")
            hot_c = hot_edges.join(F.broadcast(hot_ranks), hot_edges["src"] == hot_ranks["id"]).select(
                "dst", (F.col("rank") * F.col("w")).alias("c")
            )
            contrib_rows = cold.unionByName(hot_c)
        contrib = contrib_rows.groupBy("dst").agg(F.sum("c").alias("s"))
        ranks = verts.join(contrib, verts["id"] == contrib["dst"], "left").select(
            "id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank")
        )
        if not small:
            # Each round's ranks are a table bucketed like the edges: the next round's
            # join reads both in place, and a lost executor costs at most one round.
            ranks = bucketed_table(ranks, "id", parts, "ranks")
        elif round_no % checkpoint_every == 0 or round_no == iterations:
            ranks = cut_lineage(ranks)
    stats = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("total")).first()
    if not stats["n"]:
        return ranks.select("id", F.col("rank").alias("pagerank"))
    factor = stats["n"] / stats["total"]
    return ranks.select("id", (F.col("rank") * F.lit(factor)).alias("pagerank"))


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    max_rounds: int = 200,
    max_broadcast_vertices: int = MAX_BROADCAST_VERTICES,
    assume_distinct: bool = False,
) -> DataFrame:
    """``(id, component)`` with the smallest id reachable from each vertex, edges undirected.

    Large-star / small-star rounds run until the edge set is a forest of stars
    centred on each component's smallest id; the loop fails loudly if that does not
    happen within ``max_rounds``. ``assume_distinct`` skips de-duplicating edges
    that are already distinct as unordered pairs. The per-node minimum tables have one row per
    vertex; when the vertex count is at most ``max_broadcast_vertices`` (checked)
    they are broadcast. Otherwise they are stored, so that adaptive execution can split
    the edges of a component's root in the join of two shuffled tables.
    """
    n_vertices = vertices.select("id").distinct().count()
    spread = F.broadcast if n_vertices <= max_broadcast_vertices else cut_lineage
    e = edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).where(
        F.col("hi") != F.col("lo")
    )
    if not assume_distinct:
        e = cut_lineage(e.distinct())
    for _ in range(max_rounds):
        # Large star: connect every larger neighbour of u to the smallest member of u's neighbourhood.
        smallest = e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
        large = (
            e.join(spread(smallest), e["lo"] == smallest["node"], "left")
            .select("hi", F.coalesce(F.col("m"), F.col("lo")).alias("lo"))
            .distinct()
        )
        # Small star: connect u and its smaller neighbours to the smallest of them.
        smallest2 = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
        joined = large.join(spread(smallest2), large["hi"] == smallest2["node"])
        small = (
            joined.select(
                F.explode(
                    F.array(
                        F.struct(F.col("hi").alias("hi"), F.col("m").alias("lo")),
                        F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")),
                    )
                ).alias("p")
            )
            .select("p.hi", "p.lo")
            .where(F.col("hi") != F.col("lo"))
            .distinct()
        )
        e = cut_lineage(small)
        # Converged when every edge points at a root and every non-root has one edge.
        # Both sides are distinct, so a root with very many edges is one row.
        roots_hit = e.select("lo").distinct().join(e.select(F.col("hi").alias("lo")).distinct(), "lo", "left_semi").limit(1).count()
        if roots_hit == 0:
            multi = e.groupBy("hi").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1).limit(1).count()
            if multi == 0:
                break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return (
        vertices.select("id")
        .distinct()
        .join(labels, "id", "left")
        .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component"))
    )


def dense_index(df: DataFrame, col: str = "id") -> DataFrame:
    """``(col, idx)``: a contiguous 0-based index for every row, computed without a single task.

    Each partition's offset is the number of rows in the partitions before it (one
    small aggregate row per partition), as in an RDD ``zipWithIndex``.
    """
    tagged = df.select(col, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    tagged = cut_lineage(tagged)
    per_part = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_first"))
    offsets = per_part.select(
        "_p", "_first", (F.sum("_n").over(_ordered_partitions()) - F.col("_n")).alias("_off")
    )
    return tagged.join(F.broadcast(offsets), "_p").select(col, (F.col("_off") + F.col("_m") - F.col("_first")).alias("idx"))


def _ordered_partitions():
    from pyspark.sql import Window

    return Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)


TRIANGLE_SCHEMA = StructType([StructField("idx", LongType()), StructField("t", DoubleType())])


def _triangle_tile(n_vertices: int):
    def score(table: pa.Table) -> pa.Table:
        lo = table.column("lo")[0].as_py()
        hi = table.column("hi")[0].as_py()
        block = table.column("block").to_numpy()
        idx = table.column("idx").to_numpy()
        nb = table.column("nbrs").combine_chunks()
        offsets = nb.offsets.to_numpy()
        flat = nb.values.to_numpy(zero_copy_only=False)

        def rows_of(b):
            sel = np.nonzero(block == b)[0]
            return idx[sel], scatter_rows(offsets, flat, None, sel, n_vertices, dtype=np.float32)

        ia, a = rows_of(lo)
        if lo == hi:
            common = a @ a.T
            t_a = (common * a[:, ia]).sum(axis=1)
            out_idx, out_t = ia, t_a
        else:
            ib, b = rows_of(hi)
            common = a @ b.T
            closed = common * a[:, ib]
            out_idx = np.concatenate([ia, ib])
            out_t = np.concatenate([closed.sum(axis=1), closed.sum(axis=0)])
        return pa.table({"idx": pa.array(out_idx, pa.int64()), "t": pa.array(out_t.astype(np.float64), pa.float64())})

    return score


def dense_triangle_counts(vertices: DataFrame, und: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Triangles per vertex as ``rowsum(A * A^2) / 2`` over tiles of 0/1 adjacency rows.

    For dense graphs this beats list intersection by orders of magnitude: each tile
    is one matrix product. Rows are indexed densely, each vertex's row is sent to the
    tiles of its block, and a task holds two blocks of ``block_rows`` rows.
    """
    verts = vertices.select("id").distinct()
    index = cut_lineage(dense_index(verts))
    n = index.count()
    # A block is block_rows dense float32 rows of n columns; keep it within 64 MB.
    block_rows = block_rows or max(64, min(1024, (64 << 20) // (4 * max(n, 1))))
    blocks = max(1, math.ceil(n / block_rows))
    both = und.select(F.col("a").alias("x"), F.col("b").alias("y")).union(und.select(F.col("b").alias("x"), F.col("a").alias("y")))
    ix = index.select(F.col("id").alias("x"), F.col("idx").alias("xi"))
    iy = index.select(F.col("id").alias("y"), F.col("idx").alias("yi"))
    adj = both.join(ix, "x").join(iy, "y").groupBy("xi").agg(F.collect_list("yi").alias("nbrs"))
    rows = index.join(adj, index["idx"] == adj["xi"], "left").select(
        "idx", F.coalesce("nbrs", F.array().cast("array<bigint>")).alias("nbrs")
    )
    rows = rows.withColumn("block", (F.col("idx") % F.lit(blocks)).cast("int"))
    tiles = rows.select(
        "idx",
        "nbrs",
        "block",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(blocks - 1)),
                lambda j: F.struct(F.least(F.col("block"), j).alias("lo"), F.greatest(F.col("block"), j).alias("hi")),
            )
        ).alias("tile"),
    ).select("idx", "nbrs", "block", "tile.lo", "tile.hi")
    parts = max(blocks * (blocks + 1) // 2, int(vertices.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    partial = tiles.repartition(parts, "lo", "hi").groupBy("lo", "hi").applyInArrow(_triangle_tile(n), TRIANGLE_SCHEMA)
    totals = partial.groupBy("idx").agg((F.sum("t") / F.lit(2.0)).alias("t"))
    return index.join(totals, "idx", "left").select(
        "id", F.round(F.coalesce(F.col("t"), F.lit(0.0))).cast("long").alias("count")
    )


def prefers_dense(n_vertices: int, n_edges: int, max_vertices: int = 60_000) -> bool:
    """Dense tiles win when the wedge work of list intersection, about E^1.5,
    outweighs the V^3 multiply-adds of the matrix product by more than BLAS's edge."""
    return 0 < n_vertices <= max_vertices and 50.0 * float(n_edges) ** 1.5 > float(n_vertices) ** 3


def triangle_counts(
    vertices: DataFrame, edges: DataFrame, method: str = "auto", assume_distinct: bool = False
) -> DataFrame:
    """``(id, count)``: triangles through each vertex, edges undirected; 0 when none.

    ``method`` is ``"sparse"`` (degree-ordered neighbour intersection), ``"dense"``
    (tiled adjacency products) or ``"auto"``, which picks by vertex and edge counts.
    ``assume_distinct`` skips de-duplicating edges already distinct as unordered pairs.
    """
    und = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).where(
        F.col("a") != F.col("b")
    )
    if not assume_distinct:
        und = und.distinct()
    if method == "auto":
        if not assume_distinct:
            und = cut_lineage(und)
        n_v = vertices.select("id").distinct().count()
        method = "dense" if prefers_dense(n_v, und.count()) else "sparse"
    if method == "dense":
        return dense_triangle_counts(vertices, und)
    deg = (
        und.select(F.col("a").alias("id"))
        .union(und.select(F.col("b").alias("id")))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("d"))
    )
    # Stored, so that a hub's edges can be split in the joins below.
    deg = cut_lineage(deg)
    da = deg.select(F.col("id").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("d").alias("db"))
    ranked = und.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = cut_lineage(
        ranked.select(
            F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
            F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        )
    )
    # The neighbour arrays are stored for the same reason.
    adj = oriented.groupBy("u").agg(F.array_sort(F.collect_list("v")).alias("nbrs"))
    adj = cut_lineage(adj)
    adj_u = adj.select(F.col("u"), F.col("nbrs").alias("nu"))
    adj_v = adj.select(F.col("u").alias("v"), F.col("nbrs").alias("nv"))
    closed = (
        oriented.join(adj_u, "u")
        .join(adj_v, "v")
        .select("u", "v", F.array_intersect("nu", "nv").alias("w"))
        .where(F.size("w") > 0)
    )
    closed = cut_lineage(closed)
    per_vertex = (
        closed.select(F.col("u").alias("id"), F.size("w").cast("long").alias("c"))
        .union(closed.select(F.col("v").alias("id"), F.size("w").cast("long").alias("c")))
        .union(closed.select(F.explode("w").alias("id"), F.lit(1).cast("long").alias("c")))
        .groupBy("id")
        .agg(F.sum("c").alias("count"))
    )
    return (
        vertices.select("id")
        .distinct()
        .join(per_vertex, "id", "left")
        .select("id", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    )

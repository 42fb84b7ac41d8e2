"""Approximate nearest neighbours by inner product over a learned partition.

Every vector is stored with the part that the classifier finds most likely. A query visits
its most likely parts until their chances add up to ``REACH``, and all rows of those parts
are scored exactly. Parts and their queries are cut into tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.groups import map_groups
from tessera.llm.partitions import Router, fit_router
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

NEIGHBOURS = 20
#: Chance of holding a neighbour that the visited parts reach together; sets recall against work.
REACH = 0.96
#: Vectors that the partition is learnt from, about; parts hold 128 of them or more.
SAMPLE = 16_000
#: Parts, a power of two. More of them make a query read fewer rows but return more candidates.
PARTS = 16
#: Most rows and queries of a tile.
TILE_ROWS, TILE_QUERIES = 16_384, 4096


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components, none null and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _homes(router: Router | None):
    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = np.zeros(batch.num_rows, np.int64)
            if router:
                parts = router.chances(_matrix(batch.column("vector")).astype(np.float32)).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.int32())], names=[*batch.schema.names, "part"])

    return home


def _visits(router: Router | None, sizes: np.ndarray, reach: float, wanted: int):
    """Each query once for every part it visits: the likeliest that reach far enough and hold enough rows."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            chances = np.ones((batch.num_rows, 1))
            if router:
                chances = router.chances(_matrix(batch.column("vector")).astype(np.float32))
            order = np.argsort(-chances, axis=1, kind="stable")
            own = np.take_along_axis(chances, order, axis=1)
            before, rows = np.cumsum(own, axis=1) - own, sizes[order]
            row, nth = np.nonzero((before < reach) | (np.cumsum(rows, axis=1) - rows < wanted))
            taken = batch.take(pa.array(row))
            parts = pa.array(order[row, nth], pa.int32())
            yield pa.RecordBatch.from_arrays([*taken.columns, parts], names=[*batch.schema.names, "part"])

    return visit


def _best(k: int):
    def best(table: pa.Table) -> pa.Table:
        asks = table.column("is_query").to_numpy(zero_copy_only=False)
        ids, vectors = table.column("id").to_numpy(), _matrix(table.column("vector")).astype(np.float64)
        query_ids, queries, row_ids, rows = ids[asks], vectors[asks], ids[~asks], vectors[~asks]
        found = []
        for start in range(0, len(queries) if len(rows) else 0, 256):
            some, some_ids = queries[start : start + 256], query_ids[start : start + 256]
            score = some @ rows.T
            score[some_ids[:, None] == row_ids[None, :]] = -np.inf
            least = np.full(len(some), -np.inf)
            if len(rows) > k:
                least = -np.partition(-score, k - 1, axis=1)[:, k - 1]
            # A matrix product may round equal vectors differently, so near ties are scored again one by one.
            slack = 1e-12 * (np.abs(some).sum(axis=1) * np.abs(rows).max() + 1)
            q, r = np.nonzero((score >= (least - slack)[:, None]) & (score > -np.inf))
            exact = np.empty(len(q))
            for i in range(0, len(q), 100_000):
                exact[i : i + 100_000] = (some[q[i : i + 100_000]] * rows[r[i : i + 100_000]]).sum(axis=1)
            order = np.lexsort((row_ids[r], -exact, q))
            q, r, exact = q[order], r[order], exact[order]
            nth = np.arange(len(q)) - np.searchsorted(q, q, "left")
            keep = nth < k
            found.append((some_ids[q[keep]], row_ids[r[keep]], exact[keep]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2])], names=["query_id", "id", "score"])

    return best


def _at(counts: np.ndarray) -> Column:
    return F.element_at(F.array(*[F.lit(int(c)) for c in counts]), F.col("part") + 1)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = NEIGHBOURS,
    reach: float = REACH,
    parts: int = PARTS,
    sample_rows: int = SAMPLE,
) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` nearest rows found for each row where ``is_query`` holds.

    Nearness is the inner product in double precision; ties go to the smaller id. A query
    is not its own neighbour. If fewer than ``k`` others exist, all are returned. Ids are
    integers. A repeated query row is asked once. Rows with a null id take no part, nor do vectors that are null, all zero,
    hold a null or non-finite component, or differ in size from most vectors. Tables too
    small for two parts are searched exactly.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    ).where("id IS NOT NULL AND vector IS NOT NULL")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(usable(F.col("vector"), common["size"] if common else 0))
    n = rows.count()
    depth = int(np.log2(max(1, min(parts, min(n, sample_rows) / 128))))
    router = None
    if depth:
        drawn = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)) < int((1 << 20) * min(1.0, sample_rows / n))
        sample = np.unique(_matrix(rows.where(drawn).select("vector").limit(2 * sample_rows).toArrow().column(0)), axis=0)
        router = fit_router(sample, depth) if len(sample) > 2**depth else None
    kind = vectors.schema[vector_col].dataType.simpleString()
    homes = cut_lineage(rows.mapInArrow(_homes(router), f"id long, vector {kind}, is_query boolean, part int"))
    sizes = np.zeros(2**depth if router else 1, dtype=np.int64)
    for r in homes.groupBy("part").count().collect():
        sizes[r["part"]] = r["count"]
    visits = cut_lineage(
        homes.where("is_query").drop("part").dropDuplicates(["id"]).mapInArrow(_visits(router, sizes, reach, k + 1), f"id long, vector {kind}, is_query boolean, part int")
    )
    asked = np.zeros(len(sizes), dtype=np.int64)
    for r in visits.groupBy("part").count().collect():
        asked[r["part"]] = r["count"]
    row_blocks, query_blocks = _at(np.maximum(1, -(-sizes // TILE_ROWS))), _at(np.maximum(1, -(-asked // TILE_QUERIES)))
    # The row's place, not its id, picks the block, so that copies of one row are spread too.
    spot = F.xxhash64(F.monotonically_increasing_id())
    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    stored = homes.withColumn("is_query", F.lit(False)).withColumn("row_block", F.pmod(spot, row_blocks).cast("int")).withColumn("query_block", every(query_blocks))
    asking = visits.withColumn("query_block", F.pmod(spot, query_blocks).cast("int")).withColumn("row_block", every(row_blocks))
    scored = map_groups(
        stored.unionByName(asking), ["part", "row_block", "query_block"], _best(k), "query_id long, id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)

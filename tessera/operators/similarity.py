"""Exact all-pairs cosine similarity as a tiled self-join.

The defining query is ``a.join(b, a.id < b.id)`` scored by a dot product, which
Spark can only plan as a nested-loop join that materializes every pair. Here the
vectors are hashed into ``B`` blocks of bounded size, one row each, and these few rows
are joined instead. Such a join reads the blocks again for each pair of them, so every
vector is shuffled once, however many blocks there are. Each pair of blocks is scored by
small matrix products inside ``mapInArrow``, whose pairs leave the task before the next
product. Only pairs above the threshold are ever rows. The arithmetic stays quadratic, which
is inherent to an exact all-pairs result.

Vectors may be dense (``array<double>``) or sparse (``indices``/``values``
arrays over ``dims`` dimensions); sparse ones travel through the shuffle
compactly and are expanded only inside the tile.

Pairs are oriented by comparing ids as strings by code point, so ``"10" < "9"``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.functions.shipping import ship_by_value
from tessera.session import cut_lineage

ship_by_value(__name__)

PAIR_SCHEMA = StructType(
    [
        StructField("src", StringType()),
        StructField("dst", StringType()),
        StructField("relationship", DoubleType()),
    ]
)

#: Tiles for each core that are enough to keep it busy.
TILES_PER_CORE = 4
#: Tasks for each core that look for neighbours. Each reads the whole table once, for all of its blocks.
READERS_PER_CORE = 2
#: Vectors in a block: smaller ones aren't worth a task, larger ones take too much memory.
LEAST_BLOCK_ROWS = 512
MOST_BLOCK_ROWS = 131_072
MOST_SPARSE_ROWS = 32_768
#: Partitions of blocks on either side of their join, which has a task for each pair of partitions.
MOST_PARTITIONS = 64
#: Rows by columns of a tile that are scored, and returned, at a time.
PATCH_ROWS = (256, 2048)
#: More than single precision can be wrong by in the dot product of two unit vectors.
SINGLE_PRECISION = 1e-4

#: Decimals that similarities are rounded to before neighbours are ranked.
RANKED_DECIMALS = 6


def _matrix(table: pa.Table, rows: np.ndarray, dims: int, sparse: bool) -> np.ndarray:
    if not sparse:
        vec = table.column("vector").combine_chunks()
        flat = np.asarray(vec.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
        full = flat.reshape(len(vec), dims) if len(vec) else np.zeros((0, dims))
        return full[rows]
    idx_col = table.column("indices").combine_chunks()
    val_col = table.column("values").combine_chunks()
    return scatter_rows(
        idx_col.offsets.to_numpy(),
        idx_col.values.to_numpy(zero_copy_only=False),
        val_col.values.to_numpy(zero_copy_only=False),
        rows,
        dims,
    )


def scatter_rows(offsets, flat_idx, flat_val, rows, dims, dtype=np.float64) -> np.ndarray:
    """Dense ``len(rows) x dims`` matrix from list-array offsets, indices and values, in one scatter."""
    starts, ends = offsets[rows], offsets[np.asarray(rows) + 1]
    lengths = ends - starts
    out = np.zeros((len(rows), dims), dtype=dtype)
    if lengths.sum() == 0:
        return out
    positions = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
    out[np.repeat(np.arange(len(rows)), lengths), np.asarray(flat_idx)[positions].astype(np.int64)] = (
        np.asarray(flat_val, dtype=dtype)[positions] if flat_val is not None else 1
    )
    return out


def _patches(n_a: int, n_b: int, same: bool):
    """Pairs of row slices that cover a tile; of a block against itself, those at or above the diagonal."""
    for i in range(0, n_a, PATCH_ROWS[0]):
        for j in range(i // PATCH_ROWS[1] * PATCH_ROWS[1] if same else 0, n_b, PATCH_ROWS[1]):
            yield slice(i, min(n_a, i + PATCH_ROWS[0])), slice(j, min(n_b, j + PATCH_ROWS[1]))


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.Table, pa.Table]]:
    """``(lo, hi, a, b)`` of each row of :func:`block_pairs`, its two blocks as tables."""
    for batch in batches:
        for lo, hi, a, b in zip(*(batch.column(c) for c in ("lo", "hi", "a", "b")), strict=True):
            yield lo.as_py(), hi.as_py(), *(pa.Table.from_batches([pa.RecordBatch.from_struct_array(x.values)]) for x in (a, b))


def read_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, bool]]:
    """Each pair of blocks as one table, with the row numbers of both and whether they are one and the same."""
    for lo, hi, a, b in read_blocks(batches):
        rows = np.arange(len(a))
        if lo == hi:
            yield a.combine_chunks(), rows, rows, True
        else:
            yield pa.concat_tables([a, b]).combine_chunks(), rows, len(a) + np.arange(len(b)), False


def oriented_pairs(table: pa.Table, rank: np.ndarray, a: np.ndarray, b: np.ndarray, scores: np.ndarray, carried: tuple[str, ...] = ()) -> pa.RecordBatch:
    """``(src, dst, relationship)`` of rows ``a`` and ``b`` of ``table``, the smaller ``rank`` first."""
    ids = table.column("id").combine_chunks()
    first = rank[a] < rank[b]
    src, dst = pa.array(np.where(first, a, b)), pa.array(np.where(first, b, a))
    columns = [ids.take(src), ids.take(dst), pa.array(scores, pa.float64())]
    columns += [table.column(c).combine_chunks().take(src) for c in carried]
    return pa.RecordBatch.from_arrays(columns, names=["src", "dst", "relationship", *carried])


def id_ranks(table: pa.Table) -> np.ndarray:
    """Place of each row's id by code point, so that pairs are oriented by comparing integers."""
    return pc.rank(table.column("id").combine_chunks(), tiebreaker="first").to_numpy()


def _similar(a: np.ndarray, b: np.ndarray, threshold: float | None, sparse: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(i, j, score)`` of the pairs of rows above ``threshold``, or of all pairs."""
    if threshold is not None and sparse:
        # Few pairs qualify: single precision finds them, double precision scores and decides.
        i, j = np.nonzero(a.astype(np.float32) @ b.astype(np.float32).T > threshold - SINGLE_PRECISION)
        found = [np.einsum("ij,ij->i", a[i[k : k + 1024]], b[j[k : k + 1024]]) for k in range(0, len(i), 1024)]
        scores = np.concatenate(found) if found else np.zeros(0)
        keep = scores > threshold
        return i[keep], j[keep], scores[keep]
    sims = a @ b.T
    i, j = np.indices(sims.shape).reshape(2, -1) if threshold is None else np.nonzero(sims > threshold)
    return i, j, sims[i, j]


def _tile_scorer(threshold: float | None, dims: int, sparse: bool, carried: tuple[str, ...] = ()):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, rows_a, rows_b, same in read_tiles(batches):
            rank = id_ranks(table)
            # The larger side of the patches is expanded once for all of the other.
            patches = sorted(_patches(len(rows_a), len(rows_b), same), key=lambda p: p[1].start)
            for part_b, beside in groupby(patches, key=lambda p: p[1]):
                b = rows_b[part_b]
                matrix_b = _matrix(table, b, dims, sparse)
                for part_a, _ in beside:
                    a = rows_a[part_a]
                    i, j, s = _similar(_matrix(table, a, dims, sparse), matrix_b, threshold, sparse)
                    ga, gb = a[i], b[j]
                    if same:
                        once = ga < gb
                        s, ga, gb = s[once], ga[once], gb[once]
                    yield oriented_pairs(table, rank, ga, gb, s, carried)

    return score


def block_count(n_rows: int, block_rows: int | None, cores: int, most_rows: int = MOST_BLOCK_ROWS) -> int:
    """Blocks to deal ``n_rows`` vectors into.

    Each block is read as many times as there are blocks. So there are only as many as keep
    all cores busy, however many vectors there are, until a block would exceed ``most_rows``.
    """
    if block_rows is None:
        enough = math.ceil(math.sqrt(TILES_PER_CORE * 2 * cores))
        block_rows = min(most_rows, max(LEAST_BLOCK_ROWS, math.ceil(n_rows / enough)))
    return max(1, math.ceil(n_rows / max(1, block_rows)))


def block_pairs(vectors: DataFrame, cols: list[str], blocks: int, parts: tuple[int, int] | None = None) -> DataFrame:
    """``(lo, hi, a, b)``: every pair of blocks of ``vectors``, a stored table, with the rows of both.

    A block's rows are one array of structs. Pairs come once, ``lo <= hi``; with ``parts`` they
    come both ways. Then either side has at most so many parts, and a task compares the blocks
    of one part with another part, which it reads once.
    """
    number = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    keyed = vectors.select(number.alias("block"), F.struct("id", *cols).alias("row"))
    # Dealt by range, few blocks meet in one partition.
    packed = keyed.repartitionByRange(min(blocks, MOST_PARTITIONS), "block").groupBy("block").agg(F.collect_list("row").alias("rows"))
    one = packed.select(F.col("block").alias("lo"), F.col("rows").alias("a"))
    other = packed.select(F.col("block").alias("hi"), F.col("rows").alias("b"))
    if parts:
        return one.coalesce(parts[0]).hint("shuffle_replicate_nl").crossJoin(other.coalesce(parts[1]))
    return one.hint("shuffle_replicate_nl").join(other, F.col("lo") <= F.col("hi"))


def block_tiles(blocks: int) -> Column:
    """The tiles ``(lo, hi)`` that the rows of column ``block`` take part in."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(blocks - 1)),
        lambda j: F.struct(F.least(F.col("block"), j).alias("lo"), F.greatest(F.col("block"), j).alias("hi")),
    )


def tile_partitions(spark: SparkSession, blocks: int) -> int:
    """Partitions for the tiles of ``blocks`` blocks.

    The shuffle's input is small but its output can be quadratic; an explicit count keeps
    adaptive execution from packing many tiles (and all their pairs) into a few tasks. With
    more partitions than tiles, few tiles meet in one.
    """
    most = 32 * spark.sparkContext.defaultParallelism
    return max(min(blocks * (blocks + 1), most), int(spark.conf.get("spark.sql.shuffle.partitions")))


def all_pairs(
    vectors: DataFrame,
    threshold: float | None,
    dims: int,
    block_rows: int | None = None,
    sparse: bool = False,
    carried: str | None = None,
) -> DataFrame:
    """``(src, dst, relationship)`` for every unordered pair of distinct ids.

    ``vectors`` has ``id`` (string, unique) and either ``vector`` (dense) or
    ``indices``/``values`` (sparse, with ``sparse=True``). Vectors are expected to be
    unit length, so the dot product is the cosine. With ``threshold`` set, only pairs
    whose dot product is strictly above it are returned. ``carried`` names a double column of
    ``vectors`` that each pair takes over from its ``src``.
    """
    extra = (carried,) if carried else ()
    cols = [*(["indices", "values"] if sparse else ["vector"]), *extra]
    schema = StructType([*PAIR_SCHEMA, *(StructField(c, DoubleType()) for c in extra)])
    # Stored once, the vectors are counted and compared without computing the features again.
    vectors = cut_lineage(vectors.select("id", *cols))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = block_count(vectors.count(), block_rows, cores, MOST_SPARSE_ROWS if sparse else MOST_BLOCK_ROWS)
    return block_pairs(vectors, cols, blocks).mapInArrow(_tile_scorer(threshold, dims, sparse, extra), schema)


def _exact_scores(a: np.ndarray, b: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
    """Dot products of the pairs of rows ``a[row]``, ``b[col]``, by one product of matrices where many are asked for."""
    if len(row) > len(a) * len(b) // 32:
        return (a @ b.T)[row, col]
    return np.einsum("ij,ij->i", a[row], b[col])


def _nearest(a: np.ndarray, b: np.ndarray, rough: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(row, column, score, rounded score)`` of each row's ``k`` highest positive scores; among equal ones the first columns.

    ``rough`` has the scores of ``a`` with ``b`` in single precision. It only tells which pairs can
    be among the highest; these are scored in double precision. Rounded scores below a row's
    ``least`` are left out.
    """
    floor = least
    if not least.all():
        last = min(k, rough.shape[1]) - 1
        floor = np.maximum(least, -np.partition(-rough, last, axis=1)[:, last] - SINGLE_PRECISION)
    # Few pairs are left to score once k good neighbours are known.
    possible = rough > (floor - SINGLE_PRECISION).astype(rough.dtype)[:, None]
    row, col = np.divmod(np.flatnonzero(possible), rough.shape[1])
    score = _exact_scores(a, b, row, col)
    rounded = np.round(score, RANKED_DECIMALS)
    keep = (rounded >= least[row]) & (rounded > 0)
    row, col, score, rounded = row[keep], col[keep], score[keep], rounded[keep]
    order = np.lexsort((col, -rounded, row))
    row, col, score, rounded = row[order], col[order], score[order], rounded[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row, "left") < k
    return row[keep], col[keep], score[keep], rounded[keep]


def _block_neighbours(k: int, dims: int):
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lo, pairs in groupby(read_blocks(batches), key=lambda x: x[0]):
            best = None
            for _, hi, *tables in pairs:
                # Rows in the order of their ids, so that among equal scores the first column wins.
                a, b = (t.take(pc.sort_indices(t.column("id"))).combine_chunks() for t in tables)
                mine, theirs = (_matrix(t, np.arange(len(t)), dims, False) for t in (a, b))
                # The k highest rounded scores of each row so far.
                best = np.zeros((len(a), k)) if best is None else best
                found = []
                for i in range(0, len(a), PATCH_ROWS[0]):
                    for j in range(0, len(b), PATCH_ROWS[1]):
                        rows, columns = slice(i, i + PATCH_ROWS[0]), slice(j, j + PATCH_ROWS[1])
                        rough = mine[rows].astype(np.float32) @ theirs[columns].astype(np.float32).T
                        if lo == hi:
                            own = np.arange(max(i, j), min(i + rough.shape[0], j + rough.shape[1]))
                            rough[own - i, own - j] = -np.inf
                        top = best[rows]
                        row, col, score, rounded = _nearest(mine[rows], theirs[columns], rough, k, top[:, -1])
                        new = np.zeros_like(top)
                        new[row, np.arange(len(row)) - np.searchsorted(row, row, "left")] = rounded
                        top[:] = -np.sort(-np.hstack([top, new]), axis=1)[:, :k]
                        found.append((i + row, j + col, score, rounded))
                row, col, score, rounded = (np.concatenate(c) for c in zip(*found, strict=True))
                keep = rounded >= best[row, -1]
                ids = [t.column("id").combine_chunks().take(pa.array(x[keep])) for t, x in ((a, row), (b, col))]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(score[keep]), pa.array(rounded[keep])], names=["id", "related", "relationship", "rounded"])

    return pick


def nearest_by_cosine(vectors: DataFrame, k: int, dims: int, block_rows: int | None = None) -> DataFrame:
    """``(id, position, related, relationship)``: the ``k`` most similar other ids of every id, exactly.

    ``vectors`` has ``id`` (string, unique) and ``vector`` (dense, unit length or zero).
    Similarities are ranked after rounding to six decimals, ties by the smaller id; pairs
    that round to 0 or less never qualify. A task compares its blocks with a large part of the
    table and keeps ``k`` rows per vector, so few rows are shuffled to be ranked.
    """
    schema = "id string, related string, relationship double, rounded double"
    vectors = cut_lineage(vectors.select("id", "vector"))
    size, cores = vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism
    rows = block_rows or min(MOST_BLOCK_ROWS, max(LEAST_BLOCK_ROWS, math.ceil(size / min(TILES_PER_CORE * cores, MOST_PARTITIONS))))
    parts = (READERS_PER_CORE * cores, max(1, math.ceil(size / (4 * MOST_BLOCK_ROWS))))
    pairs = block_pairs(vectors, ["vector"], max(1, math.ceil(size / rows)), parts)
    near = pairs.mapInArrow(_block_neighbours(k, dims), schema)
    position = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("rounded"), "related"))
    return near.withColumn("position", position).where(F.col("position") <= k).select("id", "position", "related", "relationship")


def sparse_unit_vectors(tfidf: DataFrame) -> DataFrame:
    """``(id, indices, values)`` from TF-IDF rows ``(id, bucket, weight)``, L2-normalized.

    Articles with no rows are absent; they have no similar partner.
    """
    entries = tfidf.where(F.col("weight") != F.lit(0.0))
    grouped = entries.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "weight"))).alias("e"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
    )
    return grouped.select(
        "id",
        F.transform("e", lambda x: x["bucket"]).alias("indices"),
        F.transform("e", lambda x: x["weight"] / F.col("norm")).alias("values"),
    )

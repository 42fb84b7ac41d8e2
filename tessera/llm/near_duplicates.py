"""Near-duplicate documents: a Jaccard join on word shingles with Bayesian candidate pruning.

Documents that share a band of MinHash values become candidates. Their signatures are
compared a slice at a time, and a pair is dropped as soon as the posterior probability
that it reaches the threshold falls below a tolerance. Documents still linked form
candidate groups, and within each group the Jaccard similarity is computed exactly.

No pair is ever a row. Equal shingle sets are collapsed first, large groups are cut
into tiles of bounded size, and a tile returns one row per document: its number of
links and the smallest document it is linked with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.groups import map_groups
from tessera.llm.words import batches_of, hash_words, mix, text_bytes
from tessera.operators.graph import connected_components
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: 25 bands of 5 values: a pair at similarity 0.8 shares no band with probability 5e-5.
BANDS, BAND_VALUES = 25, 5
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-6
#: Most documents of one side of a tile.
BLOCK = 1000
#: Shingles of one side of a tile, about; long documents make blocks smaller.
BLOCK_SHINGLES = 1_000_000

_N = BANDS * BAND_VALUES
_SHINGLE_CODES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_HASH_CODES = mix(np.arange(1000, 1000 + 2 * _N, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text under five words is one shingle."""
    words, _, bounds = hash_words(*text_bytes(texts))
    runs = words * _SHINGLE_CODES[0]
    for k in range(1, SHINGLE_WORDS):
        runs[:-k] += words[k:] * _SHINGLE_CODES[k]
    runs, out = mix(runs), []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(runs[a : b - SHINGLE_WORDS + 1]))
        else:
            own = words[a:b] * _SHINGLE_CODES[: b - a]
            out.append(mix(np.array([own.sum(dtype=np.uint64) + np.uint64(b - a)])) if b > a else own)
    return out


def _set_key(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)]).tobytes()


def _signature(shingles: np.ndarray) -> bytes:
    """The smallest value of the set under each hash function, its upper 32 bits."""
    least = np.full(_N, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        np.minimum(least, (part[None, :] * _HASH_CODES[:_N, None] + _HASH_CODES[_N:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in batches_of(whole, "text"):
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([_set_key(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_signature(s) if len(s) else None for s in sets], pa.binary()),
                ],
                names=["id", "shingle_set", "shingles", "signature"],
            )


@lru_cache
def least_matches(seen: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among ``seen`` with which a pair may still reach the threshold.

    With a uniform prior, the posterior of the similarity after m matches in n values is
    Beta(m + 1, n - m + 1); it exceeds t with the probability that at most m of n + 1
    trials of chance t succeed.
    """
    below = 0.0
    for m in range(seen + 1):
        below += comb(seen + 1, m) * threshold**m * (1 - threshold) ** (seen + 1 - m)
        if below >= tolerance:
            return m
    return seen


def likely_pairs(left: np.ndarray, right: np.ndarray, same: bool, threshold: float, tolerance: float):
    """Index pairs of signature rows that survive every slice of the comparison."""
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    rows = max(1, 2_000_000 // max(1, len(right) * BANDS))
    for start in range(0, len(left), rows):
        part = left[start : start + rows]
        equal = (part[:, None, :BANDS] == right[None, :, :BANDS]).sum(axis=2)
        a, b = np.nonzero(equal >= least_matches(BANDS, threshold, tolerance))
        equal = equal[a, b]
        a += start
        if same:
            keep = a < b
            a, b, equal = a[keep], b[keep], equal[keep]
        for seen in range(BANDS, _N, BANDS):
            equal = equal + (left[a, seen : seen + BANDS] == right[b, seen : seen + BANDS]).sum(axis=1)
            keep = equal >= least_matches(seen + BANDS, threshold, tolerance)
            a, b, equal = a[keep], b[keep], equal[keep]
        found_a.append(a)
        found_b.append(b)
    return np.concatenate(found_a), np.concatenate(found_b)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node reachable over the links ``a``-``b``."""
    label = np.arange(n)
    while len(a):
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            break
    return label


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Rows of a tile's two blocks; both are all rows if the tile compares a block with itself."""
    block, first = table.column("block").to_numpy(), table.column("tile_a")[0].as_py()
    if first == table.column("tile_b")[0].as_py():
        rows = np.arange(table.num_rows)
        return rows, rows, True
    return np.flatnonzero(block == first), np.flatnonzero(block != first), False


def _link_candidates(threshold: float, tolerance: float):
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, _N)
        left, right, same = _sides(table)
        a, b = likely_pairs(signatures[left], signatures[right], same, threshold, tolerance)
        label = smallest_linked(table.num_rows, left[a], right[b])
        moved = np.flatnonzero(label != np.arange(len(label)))
        ids = table.column("id")
        return pa.table([ids.take(pa.array(moved)), ids.take(pa.array(label[moved]))], names=["src", "dst"])

    return link


def common_shingles(sets: list[np.ndarray], dense_from: int = 32) -> np.ndarray:
    """Matrix of the number of shingles that each two sets share (upper triangle).

    Shingles in few sets are counted pair by pair, those in many by a matrix product.
    """
    n = len(sets)
    shared = np.zeros(n * n, dtype=np.int64)
    values = np.concatenate(sets)
    rows = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    rows = rows[order]
    _, column, degree = np.unique(values[order], return_inverse=True, return_counts=True)
    many = degree[column] >= dense_from
    few, few_rows = column[~many], rows[~many]
    for step in range(1, dense_from):
        pair = few[:-step] == few[step:]
        if not pair.any():
            break
        shared += np.bincount(few_rows[:-step][pair] * n + few_rows[step:][pair], minlength=n * n)
    shared = shared.reshape(n, n)
    if many.any():
        names, at = np.unique(column[many], return_inverse=True)
        dense_rows = rows[many]
        for start in range(0, len(names), 4096):
            inside = (at >= start) & (at < start + 4096)
            holds = np.zeros((n, min(4096, len(names) - start)), dtype=np.float32)
            holds[dense_rows[inside], at[inside] - start] = 1
            shared += np.rint(holds @ holds.T).astype(np.int64)
    return np.triu(shared, 1)


def _verify(threshold: float):
    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        sets = shingle_sets(table.column("text"))
        # An id that repeats with another text brings that text too; the key tells them apart.
        meant = [len(s) > 0 and _set_key(s) == k for s, k in zip(sets, table.column("shingle_set").to_pylist(), strict=True)]
        table, sets = table.filter(pa.array(meant)), [s for s, m in zip(sets, meant, strict=True) if m]
        if not sets:
            return pa.table([table.column("id"), table.column("id"), pa.array([], pa.int64())], names=["src", "dst", "links"])
        size = np.array([len(s) for s in sets])
        shared = common_shingles(sets)
        a, b = np.nonzero(shared)
        both = shared[a, b]
        close = both / (size[a] + size[b] - both) >= threshold
        if table.column("tile_a")[0].as_py() != table.column("tile_b")[0].as_py():
            block = table.column("block").to_numpy()
            close &= block[a] != block[b]
        a, b = a[close], b[close]
        copies = table.column("copies").to_numpy()
        links = np.bincount(a, copies[b], len(sets)) + np.bincount(b, copies[a], len(sets))
        ids, label = table.column("id"), smallest_linked(len(sets), a, b)
        return pa.table([ids, ids.take(pa.array(label)), pa.array(links.astype(np.int64))], names=["src", "dst", "links"])

    return verify


def _tiles(rows: DataFrame, blocks: str) -> DataFrame:
    """Deal a group's rows into ``blocks`` blocks and copy each row to every tile of two blocks."""
    rows = rows.withColumn("block", F.expr(f"int(pmod(xxhash64(id), {blocks}))"))
    tile = F.explode(F.expr(f"transform(sequence(0, int({blocks}) - 1), o -> struct(least(block, o) AS a, greatest(block, o) AS b))"))
    return rows.withColumn("tile", tile).withColumns({"tile_a": F.col("tile.a"), "tile_b": F.col("tile.b")}).drop("tile")


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """``(id_col, class_id, links)`` for every row: its class and its number of near duplicates.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    shingles (lower case, cut at ASCII white space) is at least ``threshold``. A class
    holds all documents connected by links and is named by its smallest id. ``links``
    counts the other documents a document is linked with, copies included.

    A text of one to four words is a single shingle. Null, empty and blank texts have no
    links and are classes of their own. Rows that repeat an id belong to one class. A row
    with a null id gets the class of its text if another row has one, and is no partner.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col)).alias("text"))
    signed = cut_lineage(
        texts.mapInArrow(_sign, f"id {kind}, shingle_set binary, shingles long, signature binary")
    )
    sets = cut_lineage(
        signed.where("id IS NOT NULL AND shingle_set IS NOT NULL")
        .groupBy("shingle_set")
        .agg(F.min(F.struct("id", "shingles", "signature")).alias("one"), F.count(F.lit(1)).alias("copies"))
        .select("shingle_set", "copies", "one.*")
    )
    width = 4 * BAND_VALUES
    bands = sets.select(
        "id",
        F.explode(
            F.array(*[F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(BANDS)])
        ).alias("bucket"),
    )
    crowded = cut_lineage(bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    together = bands.join(crowded, "bucket").join(sets.select("id", "signature"), "id")
    candidates = map_groups(
        _tiles(together, f"ceil(n / {BLOCK})"),
        ["bucket", "tile_a", "tile_b"],
        _link_candidates(threshold, tolerance),
        f"src {kind}, dst {kind}",
    )
    candidates = cut_lineage(candidates.distinct())
    ends = candidates.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = cut_lineage(
        connected_components(ends, candidates, assume_distinct=True)
        .withColumnRenamed("component", "group")
        .join(sets.drop("signature"), "id")
    )
    sizes = cut_lineage(
        groups.groupBy("group").agg(
            F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).alias("blocks")
        )
    )
    exact = cut_lineage(
        map_groups(
            _tiles(texts.join(groups.join(sizes, "group"), "id"), "blocks"),
            ["group", "tile_a", "tile_b"],
            _verify(threshold),
            f"src {kind}, dst {kind}, links long",
        )
    )
    links = exact.groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("near"))
    linked = exact.where("src != dst").select("src", "dst").distinct()
    vertices = exact.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    named = connected_components(vertices, linked, assume_distinct=True)
    classes = cut_lineage(
        sets.select("shingle_set", "id", "copies")
        .join(named, "id", "left")
        .join(links, "id", "left")
        .where("copies > 1 OR near > 0")
        .select(
            "shingle_set",
            F.coalesce("component", "id").alias("class_id"),
            (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    return (
        signed.select("id", "shingle_set")
        .join(classes, "shingle_set", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each class only the document with the smallest id stays."""
    surplus = near_duplicate_classes(docs, id_col, text_col).where(F.col(id_col) != F.col("class_id"))
    return docs.join(surplus.select(id_col), id_col, "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))

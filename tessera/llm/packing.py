"""Pack documents into sequences of fixed length by patterns fitted to the length histogram.

Patterns of up to three lengths that fill a sequence exactly are fitted to the histogram
by non-negative least squares. Whole repeats of each pattern are taken, and the lengths
left over are packed best fit first. All of this works on counts by length, so its size
depends on the sequence length alone. The pieces then look up their places as Spark tasks.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.numbering import number_rows
from tessera.llm.words import batches_of
from tessera.sources.tables import read_table

MAX_TOKENS = 1024
#: Id that ends every document.
END_ID = 2
#: Steps of the least-squares fit; what it misses is left to the best-fit pass.
FIT_STEPS = 400


def _cut(tokenizer_path: str, max_tokens: int, end_id: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tessera.llm.tokens import WordTokenizer

        tokenizer = WordTokenizer(tokenizer_path)
        for whole in batches:
            for batch in batches_of(whole, "text"):
                ids, bounds = tokenizer.encode(batch.column("text"))
                rows, found = [], []
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    first = (len(own) - 1) % max_tokens + 1
                    for piece, start in enumerate([0, *range(first, len(own), max_tokens)]):
                        part = own[start : first + piece * max_tokens]
                        data = part.tobytes()
                        rows.append(row)
                        found.append((piece, start, len(part), zlib.crc32(data), data if with_ids else None))
                columns = list(zip(*found, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(rows, pa.int64())),
                        pa.array(columns[0], pa.int32()),
                        *[pa.array(c, pa.int64()) for c in columns[1:4]],
                        pa.array(columns[4], pa.binary()),
                    ],
                    names=["id", "piece", "start", "length", "ids_crc32", "ids"],
                )

    return cut


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """``(id_col, piece, start, length, ids_crc32, ids)``: the documents' ids in pieces that fit a sequence.

    Only longer documents are cut, into full pieces after a first one that takes the
    remainder. ``ids`` holds unsigned 32-bit little-endian ids. A null text is an empty
    one: it has just the end id.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(
            _cut(tokenizer_path, max_tokens, end_id, with_ids),
            f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary",
        )
        .withColumnRenamed("id", id_col)
    )


def exact_patterns(lengths: np.ndarray, total: int) -> np.ndarray:
    """Rows of three lengths, ascending and padded with 0 in front, that add up to ``total``."""
    there = np.zeros(total + 1, dtype=bool)
    there[lengths] = True
    there[0] = True
    a, b = np.meshgrid(np.flatnonzero(there), np.flatnonzero(there), indexing="ij")
    a, b = a[a <= b], b[a <= b]
    c = total - a - b
    fits = (c >= b) & there[np.maximum(c, 0)]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def fit_patterns(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative repeats of each pattern whose lengths come closest to ``counts`` in squares.

    Misses weigh by length: short pieces left over still fill gaps, long ones don't.
    Accelerated projected gradient steps; a pattern matrix is never built.
    """
    weight = np.arange(len(counts)) / len(counts)

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, k], x, len(counts)) for k in range(3))
        total[0] = 0
        return total

    def slope(r: np.ndarray) -> np.ndarray:
        return (r * weight)[patterns].sum(axis=1)

    probe = np.ones(len(patterns))
    for _ in range(20):  # power iteration for the largest curvature
        probe = slope(used(probe))
        curve = np.linalg.norm(probe)
        probe /= curve
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - slope(used(ahead) - counts) / (1.05 * curve))
        quicker = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = new + (pace - 1) / quicker * (new - x)
        x, pace = new, quicker
    return x


def best_fit(left: dict[int, int], total: int) -> Counter:
    """Pack the counted lengths, longest first, each into the fullest sequence that still takes it."""
    made: Counter = Counter()
    open_by_room: dict[int, Counter] = {}
    rooms: list[int] = []

    def put(room: int, lengths: tuple, n: int) -> None:
        if room not in open_by_room:
            open_by_room[room] = Counter()
            insort(rooms, room)
        open_by_room[room][lengths] += n

    for length in sorted(left, reverse=True):
        due = left[length]
        while due:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(total // length, due)
                put(total - each * length, (length,) * each, due // each)
                due -= due // each * each
                continue
            room = rooms[at]
            lengths, n = open_by_room[room].popitem()
            each = min(room // length, due)
            taken = min(n, due // each)
            if n > taken:
                open_by_room[room][lengths] = n - taken
            elif not open_by_room[room]:
                del open_by_room[room], rooms[at]
            put(room - each * length, lengths + (length,) * each, taken)
            due -= taken * each
    for group in open_by_room.values():
        made.update(group)
    return made


def plan_sequences(histogram: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their repeats, which together use up the histogram."""
    left = {k: n for k, n in histogram.items() if n}
    plan: Counter = Counter()
    if full := left.pop(max_tokens, 0):
        plan[(max_tokens,)] = full
    if left:
        patterns = exact_patterns(np.array(sorted(left)), max_tokens)
        if len(patterns):
            counts = np.zeros(max_tokens + 1)
            counts[list(left)] = list(left.values())
            repeats = np.rint(fit_patterns(patterns, counts)).astype(np.int64)
            for at in np.argsort(-repeats, kind="stable"):
                if not repeats[at]:
                    break
                lengths = Counter(int(v) for v in patterns[at] if v)
                n = min(int(repeats[at]), *(left.get(v, 0) // k for v, k in lengths.items()))
                if n:
                    plan[tuple(sorted(lengths.elements()))] += n
                    for v, k in lengths.items():
                        left[v] -= n * k
        plan.update(best_fit({k: n for k, n in left.items() if n}, max_tokens))
    return sorted(plan.items())


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``(length, first rank, each, first sequence, offset)``: who of a length goes where.

    ``each`` pieces of the length lie side by side in every repeat of the pattern.
    """
    rows, taken, sequence = [], Counter(), 0
    for lengths, n in plan:
        offset = 0
        for length, each in sorted(Counter(lengths).items()):
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += n * each
            offset += length * each
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _place(places: np.ndarray):
    span = np.int64(1) << np.int64(44)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] * span + places[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, each, sequence, offset = places[np.searchsorted(keys, length * span + rank, "right") - 1].T
            step = rank - first
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array(sequence + step // each), pa.array(offset + step % each * length)],
                names=[*names, "sequence_id", "offset"],
            )

    return place


def pack_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few sequences as found.

    ``pieces`` has a column ``length`` of 1 to ``max_tokens``. Places in a sequence have no gaps.
    Pass narrow rows; join long columns such as ids afterwards.
    """
    ranked = number_rows(pieces, ["length"], "rank")
    histogram = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = _places(plan_sequences(histogram, max_tokens))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInArrow(_place(places), f"{schema}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(sequence_id, tokens, ids)``: the packed sequences themselves, ids as little-endian 32-bit values."""
    pieces = token_pieces(docs, tokenizer_path, id_col, text_col)
    placed = pack_pieces(pieces.select("length", "ids"))
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), joined.alias("ids"))


def packing_plan(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document lies, without the ids."""
    return pack_pieces(token_pieces(docs, tokenizer_path, with_ids=False).drop("ids"))


def document_packing(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Places of all documents; the tokenizer defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

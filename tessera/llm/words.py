"""Words of Arrow text columns as 64-bit hashes, computed with array operations.

A word is a run of bytes other than ASCII white space (space, and tab to carriage
return). White space bytes never occur inside a multi-byte UTF-8 character, so the
split works on the bytes of the column's buffer and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; memory is a small multiple of this, however long a text is.
CHUNK = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
#: Bytes that separate words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_MULTIPLIER, CHUNK + 1)
_INVERSE = _powers(pow(_MULTIPLIER, -1, 2**64), CHUNK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's bounds in them (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def _pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes near every ``CHUNK`` bytes, never inside a word."""
    start, n = 0, len(data)
    while start < n:
        end = min(start + CHUNK, n)
        if end < n:
            gaps = np.flatnonzero(SPACE[data[start:end]])
            at = bounds[np.searchsorted(bounds, end, "right") - 1]
            best = max(int(at), start + int(gaps[-1]) + 1 if len(gaps) else 0)
            if best > start:
                end = best
            else:  # one word longer than a chunk
                nxt = int(bounds[np.searchsorted(bounds, end, "left")])
                while end < nxt and not SPACE[data[end : end + CHUNK]].any():
                    end = min(end + CHUNK, nxt)
                if end < nxt:
                    end = min(nxt, end + int(np.argmax(SPACE[data[end : end + CHUNK]])))
        yield start, end
        start = end


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte position of every word, and each text's bounds in the list of words."""
    hashes, starts = [], []
    for lo, hi in _pieces(data, bounds):
        part = data[lo:hi]
        inside = ~SPACE[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        breaks = bounds[np.searchsorted(bounds, lo) : np.searchsorted(bounds, hi)] - lo
        first[breaks] |= inside[breaks]
        at = np.flatnonzero(first)
        if not len(at):
            continue
        powers, inverse = _POWERS, _INVERSE
        if len(part) > CHUNK:
            powers, inverse = _powers(_MULTIPLIER, len(part)), _powers(pow(_MULTIPLIER, -1, 2**64), len(part))
        terms = _BYTE_CODES[part] * powers[: len(part)]
        terms[~inside] = 0
        hashes.append(np.add.reduceat(terms, at) * inverse[at])
        starts.append(at + lo)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    starts = np.concatenate(starts)
    return mix(np.concatenate(hashes)), starts, np.searchsorted(starts, bounds)


def hash_pieces(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each piece of the bytes, from its start to the next one's; ``starts`` begins at 0."""
    out, ends = np.empty(len(starts), dtype=np.uint64), np.append(starts[1:], len(data))
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK, "right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        powers, inverse = _POWERS, _INVERSE
        if hi - lo > CHUNK:
            powers, inverse = _powers(_MULTIPLIER, hi - lo), _powers(pow(_MULTIPLIER, -1, 2**64), hi - lo)
        at = starts[i:j] - lo
        out[i:j] = np.add.reduceat(_BYTE_CODES[data[lo:hi]] * powers[: hi - lo], at) * inverse[at]
        i = j
    return mix(out)


def batches_of(table: pa.RecordBatch, column: str, max_bytes: int = 4 * CHUNK) -> Iterator[pa.RecordBatch]:
    """Split a record batch so that each part holds about ``max_bytes`` of text, or one longer text."""
    _, bounds = text_bytes(table.column(column))
    start = 0
    while start < table.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1)
        yield table.slice(start, end - start)
        start = end

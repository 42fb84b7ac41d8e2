"""An index over a long list of terms, to find the first one that each text contains.

Every term is filed under one fixed-length piece of its bytes, the piece that fewest terms
share. Texts are cut into pieces at every position, all texts of a batch at once; a hash
table tells which pieces are filed at all, and only their terms are compared with the text.
So the work follows the length of the texts and hardly the length of the list.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tessera.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Piece lengths in bytes. A term uses the longest that fits into it.
PIECES = (8, 4, 2, 1)
#: Candidates compared at a time.
AT_ONCE = 1 << 20


def _pieces(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes from every position on as one number, for all positions where they fit."""
    n = len(data) - size + 1
    out = np.empty(max(0, n), dtype=f"<u{size}")
    for shift in range(min(size, n)):
        own = (len(data) - shift) // size
        out[shift::size] = np.frombuffer(data[shift : shift + own * size].tobytes(), dtype=out.dtype)
    return out


class _Files:
    """The terms filed under pieces of one length."""

    def __init__(self, size: int, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: np.ndarray):
        self.size = size
        pieces = _pieces(data, size)
        counts = lengths - size + 1
        term = np.repeat(np.arange(len(order)), counts)
        offset = np.arange(len(term)) - np.repeat(np.cumsum(counts) - counts, counts)
        own = pieces[starts[term] + offset]
        _, which, shared = np.unique(own, return_inverse=True, return_counts=True)
        best = np.lexsort((offset, shared[which], term))
        best = best[np.concatenate([[True], term[best][1:] != term[best][:-1]])]
        by_piece = np.argsort(own[best], kind="stable")
        self.pieces, self.offset, self.order = own[best][by_piece], offset[best][by_piece], order[by_piece]
        self.starts, self.lengths = starts[by_piece], lengths[by_piece]
        self.bits = max(8, min(22, int(len(order)).bit_length() + 4))
        self.filed = np.zeros(1 << self.bits, dtype=bool)
        self.filed[self._slot(self.pieces)] = True

    def _slot(self, pieces: np.ndarray) -> np.ndarray:
        return (pieces.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def candidates(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``data`` and terms whose piece stands there."""
        pieces = _pieces(data, self.size)
        at = np.flatnonzero(self.filed[self._slot(pieces)])
        first, last = (np.searchsorted(self.pieces, pieces[at], side) for side in ("left", "right"))
        n = last - first
        term = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.repeat(at, n), term


class TermIndex:
    """Finds the first term, in list order, that is a part of a text; case and every character count."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        coded = [t.encode() for t in self.terms]
        self.empty = next((i for i, t in enumerate(coded) if not t), len(coded))
        self.data = np.frombuffer(b"".join(coded), dtype=np.uint8)
        lengths = np.array([len(t) for t in coded], dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        self.files = []
        longer = np.inf
        for size in PIECES:
            mine = np.flatnonzero((lengths >= size) & (lengths < longer))
            longer = size
            if len(mine):
                self.files.append(_Files(size, self.data, starts[mine], lengths[mine], mine))

    def first(self, texts: pa.Array) -> pa.Array:
        """The first contained term of each text, null if there is none or the text is null."""
        column = texts.fill_null("").cast(pa.large_string())
        bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        best = np.full(len(texts), self.empty, dtype=np.int64)
        data = column.buffers()[2]
        if len(texts) and data is not None and bounds[-1] > bounds[0]:
            data = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
            bounds = bounds - bounds[0]
            for files in self.files:
                at, term = files.candidates(data)
                for k in range(0, len(at), AT_ONCE):
                    self._compare(files, data, bounds, at[k : k + AT_ONCE], term[k : k + AT_ONCE], best)
        found = pa.array(best, mask=(best == len(self.terms)) | texts.is_null().to_numpy(zero_copy_only=False))
        return pa.array(self.terms, pa.string()).take(found)

    def _compare(self, files: _Files, data: np.ndarray, bounds: np.ndarray, at: np.ndarray, term: np.ndarray, best: np.ndarray) -> None:
        begin, size, order = at - files.offset[term], files.lengths[term], files.order[term]
        text = np.searchsorted(bounds, at, "right") - 1
        # Only terms that stand before the best one so far, and lie within the text.
        open_ = np.flatnonzero((order < best[text]) & (begin >= bounds[text]) & (begin + size <= bounds[text + 1]))
        if not len(open_):
            return
        begin, size, start = begin[open_], size[open_], files.starts[term[open_]]
        first = np.cumsum(size) - size
        step = np.arange(size.sum()) - np.repeat(first, size)
        same = data[np.repeat(begin, size) + step] == self.data[np.repeat(start, size) + step]
        hit = open_[np.logical_and.reduceat(same, first)]
        np.minimum.at(best, text[hit], order[hit])

"""Token ids of text columns by a byte-level BPE tokenizer, each distinct word encoded once.

The tokenizer splits a text into words before it merges bytes, and never merges across
words. A single space between two characters that are no white space always starts a new
word. So texts can be cut there, and equal pieces, found by their 64-bit hashes, share
one call of the tokenizer.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tessera.llm.words import hash_pieces, text_bytes

#: Words whose ids a worker remembers, in about 50 bytes each, before it starts afresh.
REMEMBERED = 1_500_000
#: How byte-level BPE splits a text into words, as the public vocabularies state it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Visible ASCII characters, and lead bytes of two- and three-byte characters among which there is no white space.
_ASCII, _LEAD_2, _LEAD_3 = np.zeros((3, 256), dtype=bool)
_ASCII[0x21:0x7F] = True
_LEAD_2[0xC3:0xE0] = True
_LEAD_3[[0xE0, *range(0xE4, 0xF0)]] = True


def word_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where texts can be cut without changing their ids, and which of them are such cuts.

    The others are the starts of texts.
    """
    spaces = np.flatnonzero(data == 0x20)
    spaces = spaces[(spaces > 0) & (spaces < len(data) - 1)]
    before, after = data[spaces - 1], data[spaces + 1]
    ends = _ASCII[before] | (_LEAD_2[data[np.maximum(spaces - 2, 0)]] & (spaces > 1) & (before >= 0x80))
    ends |= _LEAD_3[data[np.maximum(spaces - 3, 0)]] & (spaces > 2) & (before >= 0x80) & (data[spaces - 2] >= 0x80) & (data[spaces - 2] < 0xC0)
    starts = _ASCII[after] | _LEAD_2[after] | _LEAD_3[after]
    is_start = np.zeros(len(data), dtype=bool)
    is_start[spaces[ends & starts]] = True
    own = bounds[:-1][np.diff(bounds) > 0]
    is_start[own] = True
    found = np.flatnonzero(is_start)
    cut = np.ones(len(found), dtype=bool)
    cut[np.searchsorted(found, own)] = False
    return found, cut


def _fast_copy(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """The same byte-level BPE for the quicker library, if the order of ids is the order of merges."""
    model = json.loads(tokenizer.to_str())
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"].get("merges", [])]
    made = [model["model"]["vocab"][a + b] for a, b in merges]
    if model["normalizer"] or (model["pre_tokenizer"] or {}).get("type") != "ByteLevel" or made != sorted(made):
        return None
    if model["pre_tokenizer"]["add_prefix_space"] or not model["pre_tokenizer"]["use_regex"]:
        return None
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class WordTokenizer:
    """Ids of whole texts, as the tokenizer in ``path`` gives them without special tokens added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.fast = _fast_copy(self.tokenizer)
        if self.fast:
            self.token_bytes = np.zeros(self.fast.n_vocab, dtype=np.int64)
            for token, i in [*self.fast._mergeable_ranks.items(), *self.fast._special_tokens.items()]:
                self.token_bytes[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_words(self, words: list[bytes], joinable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has.

        Words cut out on both sides keep their ids when they stand side by side, so one call takes them all.
        """
        joined = self.fast.encode_to_numpy(
            b"".join(w for w, j in zip(words, joinable, strict=True) if j).decode(), allowed_special="all"
        ).astype(np.uint32)
        ends = np.cumsum(np.array([len(w) for w in words], dtype=np.int64)[joinable])
        upto = np.searchsorted(np.cumsum(self.token_bytes[joined]), ends, "right")
        alone = [self.fast.encode_to_numpy(words[i].decode(), allowed_special="all") for i in np.flatnonzero(~joinable)]
        sizes = np.zeros(len(words), np.int64)
        sizes[joinable] = np.diff(upto, prepend=0)
        sizes[~joinable] = [len(a) for a in alone]
        ids, mine = np.empty(sizes.sum(), np.uint32), np.repeat(joinable, sizes)
        ids[mine] = joined
        ids[~mine] = np.concatenate([np.zeros(0, np.uint32), *alone])
        return ids, sizes

    def _learn(self, hashes: np.ndarray, words: list[bytes], joinable: np.ndarray) -> None:
        ids, sizes = self._encode_words(words, joinable)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and each text's bounds in them; null is an empty text."""
        if not self.fast:
            found = [e.ids for e in self.tokenizer.encode_batch([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
            bounds = np.cumsum([0, *map(len, found)])
            return np.fromiter((i for ids in found for i in ids), np.uint32, bounds[-1]), bounds
        data, bounds = text_bytes(texts)
        starts, cut = word_starts(data, bounds)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        hashes, first, which = np.unique(hash_pieces(data, starts), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > REMEMBERED:
            self._forget()
        near = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        new = self.hashes[near] != hashes if len(self.hashes) else np.ones(len(hashes), dtype=bool)
        if new.any():
            raw, ends = data.tobytes(), np.append(starts[1:], len(data))
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            joinable = cut & np.append(cut[1:], False)
            self._learn(hashes[new], [raw[a:b] for a, b in spans], joinable[first[new]])
        at = np.searchsorted(self.hashes, hashes)[which]
        lengths = self.sizes[at]
        done = np.cumsum(lengths)
        take = np.repeat(self.starts[at] - (done - lengths), lengths) + np.arange(done[-1])
        counts = np.concatenate([[0], done])
        return self.ids[take], counts[np.searchsorted(starts, bounds)]

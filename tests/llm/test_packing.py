"""Packed token pieces against the tokenizer itself, and exact use of every sequence."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm.packing import best_fit, default_tokenizer, pack_pieces, packed_sequences, packing_plan, plan_sequences, token_pieces
from tessera.llm.tokens import WordTokenizer

# Made-up texts with unusual white space, scripts and the text of a special token.
TEXTS = [
    None, "", " ", "  two  spaces ", "tab\t x\n y \n\nz é à", "it's 'll we  ", "x <|endoftext|> y", "a\u00a0 b \u2003c \u3000 d",
    "日本 語 한 국 हिन्दी में", "👍 👍 x 👍", "plain words, and more of them. " * 300, "é  é \u0085 é", "<|endoftext|>",
]


def test_ids_equal_the_tokenizer():
    own, plain = WordTokenizer(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for _ in range(2):  # the second time from remembered words
        ids, bounds = own.encode(pa.array(TEXTS))
        got = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_other_tokenizers_encode_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, plain = WordTokenizer(path), Tokenizer.from_file(path)
    ids, bounds = own.encode(pa.array(TEXTS))
    assert ids.tolist() == [i for t in TEXTS for i in plain.encode(t or "", add_special_tokens=False).ids]
    assert len(bounds) == len(TEXTS) + 1


def test_plan_fills_sequences_without_gaps(documents):
    docs = documents(list(enumerate(TEXTS)))
    plain = Tokenizer.from_file(default_tokenizer())
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    taken, pieces = defaultdict(list), defaultdict(list)
    for r in packing_plan(docs, default_tokenizer()).collect():
        ids = want[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        taken[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for spans in taken.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 1024
    for doc, found in pieces.items():
        found.sort()
        assert [p for p, _, _ in found] == list(range(len(found)))
        assert sum(n for _, _, n in found) == len(want[doc])
        assert all(n == 1024 for _, _, n in found[1:])


def test_sequences_hold_all_ids(documents):
    docs = documents(list(enumerate(TEXTS)))
    rows = packed_sequences(docs, default_tokenizer()).collect()
    pieces = token_pieces(docs, default_tokenizer()).collect()
    assert sum(len(r.ids) for r in rows) == sum(len(p.ids) for p in pieces)
    assert all(len(r.ids) == 4 * r.tokens for r in rows)
    assert all(any(bytes(p.ids) in bytes(r.ids) for r in rows) for p in pieces)


def test_plan_uses_up_the_histogram_and_wastes_little():
    rng = random.Random(2)
    histogram = {n: rng.randrange(1, 60) for n in range(1, 1025)}
    plan = plan_sequences(histogram)
    used = defaultdict(int)
    for lengths, n in plan:
        assert sum(lengths) <= 1024
        for length in lengths:
            used[length] += n
    assert used == histogram
    tokens = sum(k * n for k, n in histogram.items())
    # Two pieces over half a sequence never share one.
    least = max(tokens / 1024, sum(n for k, n in histogram.items() if k > 512))
    assert sum(n for _, n in plan) <= 1.005 * least


def test_best_fit_by_hand():
    assert best_fit({6: 2, 4: 2, 5: 1}, 10) == {(6, 4): 2, (5,): 1}
    assert best_fit({3: 7}, 10) == {(3, 3, 3): 2, (3,): 1}


def test_empty_table(documents):
    assert packing_plan(documents([]), default_tokenizer()).collect() == []


def test_other_columns_stay(spark):
    pieces = spark.createDataFrame([("a", 5, 1), (None, 5, 2), ("a", 5, 1)], "rank string, length long, offset_of int")
    got = pack_pieces(pieces.withColumnRenamed("rank", "name")).collect()
    assert sorted((r.offset, r.length) for r in got) == [(0, 5), (5, 5), (10, 5)]

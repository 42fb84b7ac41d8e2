"""Weights, limits and budgets of the source mix."""

import math
from collections import Counter, defaultdict

import pytest

from tessera.llm.mixing import mix_sources, mixed_documents


@pytest.fixture(scope="module")
def docs(documents):
    rows = [(i, "w " * (i % 7 + 1), None, "big") for i in range(600)]
    rows += [(1000 + i, "w " * 5, None, "small") for i in range(40)]
    rows += [(2000 + i, "w " * 5, None, None) for i in range(60)]
    return documents([*rows, (3000, None, None, "big"), (3001, "", None, "blank")])


def test_weights_meet_the_entropy_and_are_realised(docs):
    rows = mix_sources(docs, evenness=0.8, max_passes=50, block_words=100).collect()
    weights = {r.source: r.weight for r in rows}
    assert set(weights) == {"big", "small", None}
    assert -sum(w * math.log(w) for w in weights.values()) / math.log(3) == pytest.approx(0.8, abs=1e-3)
    words = Counter()
    for r in rows:
        words[r.source] += r.words
    budget = sum((i % 7 + 1) for i in range(600)) + 500
    for source, weight in weights.items():
        assert 0 <= words[source] - weight * budget < 7


def test_repetition_limit_wins(docs):
    rows = mix_sources(docs, evenness=1.0, max_passes=2.0).collect()
    assert max(r["pass"] for r in rows) <= 2
    passes = Counter((r.doc_id, r.source) for r in rows)
    assert max(passes.values()) <= 3


def test_every_full_pass_has_each_document_once_in_another_order(docs):
    orders = defaultdict(list)
    for r in sorted(mix_sources(docs, evenness=1.0, max_passes=50, block_words=50).collect(), key=lambda r: r.place):
        if r.source == "small":
            orders[r["pass"]].append(r.doc_id)
    full = [o for p, o in orders.items() if p < max(orders)]
    assert len(full) > 1 and full[0] != full[1]
    assert all(sorted(o) == list(range(1000, 1040)) for o in full)


def test_documents_are_repeated_as_drawn(docs):
    drawn = Counter(r.doc_id for r in mix_sources(docs).collect())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == drawn


def test_empty_and_wordless_tables(documents):
    assert mix_sources(documents([])).collect() == []
    assert mix_sources(documents([(1, None), (2, " ")])).collect() == []


def test_null_and_repeated_ids_are_drawn_row_by_row(documents):
    docs = documents([(1, "a b c d", "en", "x")] * 3 + [(None, "e f g h", "en", "x"), (2, "i j k l", "en", "x")])
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(r.text for r in mixed.collect()) == ["a b c d"] * 3 + ["e f g h", "i j k l"]

"""The Jaccard join against all pairs compared by brute force."""

import random

import pytest

from tessera.llm.near_duplicates import least_matches, near_duplicate_classes, one_of_each_class


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, threshold=0.8):
    sets = {i: shingles(t) for i, t in rows}
    links = {i: set() for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold:
                links[a].add(b)
                links[b].add(a)
    classes = {}
    for start in sorted(sets):
        if start not in classes:
            todo = [start]
            while todo:
                at = todo.pop()
                if at not in classes:
                    classes[at] = start
                    todo += links[at]
    return {i: (classes[i], len(links[i])) for i in sets}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n ", "one two", "One  two", "one two three", "a b c d e", "a b c d e"]
    for _ in range(6):
        base = rng.choices(words, k=rng.choice([30, 80, 200]))
        texts += [" ".join(base)] * rng.choice([1, 3])
        for _ in range(12):
            near = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(" ".join(near))
    texts.append(" ".join(rng.choices(words, k=20_000)))
    return list(enumerate(texts))


def test_classes_and_links_equal_brute_force(documents, rows):
    got = {r.doc_id: (r.class_id, r.links) for r in near_duplicate_classes(documents(rows)).collect()}
    assert got == brute_force(rows)


def test_small_blocks_give_the_same_result(documents, rows, monkeypatch):
    monkeypatch.setattr("tessera.llm.near_duplicates.BLOCK", 3)
    got = {r.doc_id: (r.class_id, r.links) for r in near_duplicate_classes(documents(rows)).collect()}
    assert got == brute_force(rows)


def test_one_document_of_each_class_stays(documents, rows):
    docs = documents(rows)
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for c, _ in brute_force(rows).values()}


def test_empty_table(documents):
    assert near_duplicate_classes(documents([])).collect() == []


def test_pruning_keeps_pairs_that_may_reach_the_threshold():
    # A pair at 0.8 matches 25 values 20 times on average; pruning starts far below.
    assert 5 < least_matches(25, 0.8, 1e-6) < 13
    assert least_matches(125, 0.8, 1e-6) > 60
